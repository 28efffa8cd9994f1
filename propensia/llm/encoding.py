"""Token ids of whole texts, encoded with a tokenizer's own library inside Spark tasks.

Most words of a corpus repeat, while a tokenizer treats each occurrence anew.  For
tokenizers that always cut before a space, a text is encoded word by word and the ids
of words seen before are reused; the result is the same as encoding the whole text.
A new word of plain letters and punctuation is put together from those two in turn, since
such tokenizers cut between them too.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from struct import pack

import numpy as np

#: White space at an end or in a run can join the next piece, so texts with such parts between spaces are encoded whole.
IRREGULAR = re.compile(r"\A(?:\s|\Z)|\s\s|\s\Z")
#: Latin letters, then punctuation that is in no contraction or special token; a line break and the same again may follow.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-`{}~]*)(?:\n([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-`{}~]*))?")
#: Words, and parts of words, kept per process; 150 to 250 bytes each.
KNOWN_WORDS = 500_000
#: Longer words are rare and are encoded each time.
WORD_CHARS = 48


def cuts_before_spaces(config: dict) -> bool:
    """Whether no token of this tokenizer can hold a space that follows another character."""
    cutter = config.get("pre_tokenizer") or {}
    if cutter.get("type") == "ByteLevel":
        return cutter["use_regex"] and not cutter["add_prefix_space"] and not config["normalizer"]
    first = (cutter.get("pretokenizers") or [{}])[0]
    pattern = first.get("pattern", {}).get("Regex", " ")
    return first.get("behavior") == "Removed" and bool(first.get("invert")) and " " not in pattern and "[^\\s" in pattern


def version(path: str) -> str:
    """A digest of the tokenizer file and the library that reads it."""
    import sentencepiece
    import tokenizers

    library = sentencepiece if path.endswith(".model") else tokenizers
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + f"{library.__name__} {library.__version__}".encode()).hexdigest()[:16]


def visible_bytes() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: printable ones as they are, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + n) for n, byte in enumerate(others)}


class Irregular(Exception):
    """A word with white space that could join the next piece of its text."""


class Parts(dict):
    """Token ids of parts that the tokenizer never joins with what is around them, encoded when first met."""

    def __init__(self, model, lower_case: bool):
        self.tokenize = model.tokenize
        self.lower_case = lower_case
        self.visible = visible_bytes()

    def __missing__(self, part: str) -> bytes:
        text = part.lower() if self.lower_case else part
        if not text.isalpha() or not text.isascii():
            text = text.encode().decode("latin-1").translate(self.visible)
        ids = [token.id for token in self.tokenize(text)] if text else []
        self[part] = found = pack(f"<{len(ids)}I", *ids)
        return found


class Words(dict):
    """Token ids of words that follow ``before``, encoded when first met."""

    def __init__(self, parts: Parts, whole: Callable[[str], bytes], before: str, line_break: str):
        self.parts, self.whole, self.before, self.line_break = parts, whole, before, line_break

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain is None:
            if IRREGULAR.search(word):
                raise Irregular(word)
            ids = self.whole(self.before + word)
        else:
            parts = self.parts
            letters, marks, more, last = plain.groups()
            ids = parts[self.before + letters]
            if marks:
                ids += parts[marks]
            if more:
                # Words around a line break hardly ever meet again.
                return ids + parts[self.line_break] + parts[more] + parts[last]
        if len(word) <= WORD_CHARS:
            self[word] = ids
        return ids

    def trim(self) -> None:
        """Forget most words once there are too many; those met first are mostly the frequent ones."""
        if len(self) > KNOWN_WORDS:
            for word in list(islice(self, KNOWN_WORDS // 4, None)):
                del self[word]


class Encoder:
    """Encodes with ``tokenizers`` (.json) or ``sentencepiece`` (.model), adding no special tokens."""

    def __init__(self, path: str):
        self.words: Words | None = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._ids = lambda text: model.encode([text], num_threads=1)[0]
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        self._ids = lambda text: model.encode_batch_fast([text], add_special_tokens=False)[0].ids
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if cuts_before_spaces(config):
            self.parts = Parts(model.model, lower_case=bool(config["normalizer"]))
            if config["pre_tokenizer"]["type"] == "ByteLevel":
                self.words = Words(self.parts, self._whole, " ", "\n")
                self.firsts = Words(self.parts, self._whole, "", "\n")
            else:  # white space has no tokens
                self.words = self.firsts = Words(self.parts, self._whole, "", "")

    def _whole(self, text: str) -> bytes:
        return np.array(self._ids(text), "<u4").tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text counts as empty."""
        for text in texts:
            if self.words is None or not text:
                yield self._whole(text or "")
                continue
            self.words.trim()
            self.firsts.trim()
            if len(self.parts) > KNOWN_WORDS:
                self.parts.clear()
            words = iter(text.split(" "))
            try:
                yield b"".join([self.firsts[next(words)], *map(self.words.__getitem__, words)])
            except Irregular:
                yield self._whole(text)


def narrow(ids: bytes) -> bytes:
    """Token ids of four bytes each in two bytes each, as vocabularies below 65,536 ids allow."""
    values = np.frombuffer(ids, "<u4")
    if len(values) and values.max() >= 1 << 16:
        raise ValueError(f"token id {values.max()} doesn't fit two bytes")
    return values.astype("<u2").tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this process for a tokenizer file that every node has under ``path``."""
    return Encoder(path)
