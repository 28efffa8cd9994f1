"""How the sources of a language differ in their words.

Word frequencies come from an inverted index that is built in a single pass.  Each task
gathers postings in memory; when they fill their share, they are written out as a run in
the order of terms and the task starts over.  Runs are cut into shards by a hash of the
term, and each shard merges its runs with a heap, so no task holds a whole vocabulary.

Every source, and every language as a whole, gives each kept term a smoothed share in
billionths.  The divergence of two shares is their squared difference over their sum.
Terms that neither of two sources holds all contribute the same, so sums over the whole
vocabulary start from that and are corrected while the terms that occur stream by.

Null texts, languages and sources count as empty ones.  Repeated rows count repeatedly.  A
source without kept terms is compared like others; a language without any has divergence 0
throughout.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from propensia.llm.scratch import stored

#: Postings that a task holds before it writes a run; 100 to 200 bytes each.
POSTINGS = 600_000
#: Bytes of text after which a run is written in any case, as long terms take more memory.
TEXT = 256 << 20
#: Bytes of a text that are split into terms at once.
SLICE = 1 << 20
#: Postings in one row of a run.
CHUNK = 2_000
#: Cells of the tables of shares that are compared at once.
CELLS = 1 << 20
CHUNKS = "shard int, lang string, first string, terms array<string>, sources array<string>, counts array<long>, docs array<long>"


def _letters() -> bytes:
    """Lower-case letters and all bytes beyond ASCII as they are, capitals in lower case, a space for any other byte."""
    return bytes(b if 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


LETTERS = _letters()


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a slice of it at a time."""
    at = 0
    while at < len(text):
        end = at + SLICE
        while end < len(text) and LETTERS[text[end]] != 32:
            end += 1
        yield text[at:end].translate(LETTERS).split()
        at = end


def _run(counts: dict, docs: dict, shards: int) -> Iterator[tuple]:
    """The postings of one run as rows of ``CHUNKS``, by shard and language, in the order of terms."""
    parts = defaultdict(list)
    for (lang, source), found in counts.items():
        seen = docs[lang, source]
        for term, n in found.items():
            parts[zlib.crc32(term) % shards, lang].append((term, source, n, seen[term]))
    for (shard, lang), postings in parts.items():
        postings.sort()
        for at in range(0, len(postings), CHUNK):
            terms, sources, n, seen = zip(*postings[at : at + CHUNK])
            terms = [term.decode() for term in terms]
            yield shard, lang, terms[0], terms, sources, n, seen


def index(docs: DataFrame, shards: int, most_postings: int = POSTINGS) -> DataFrame:
    """Runs of postings of ``docs`` (text, lang, source), as ``CHUNKS``; a task holds about ``most_postings`` at a time."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("shard", pa.int32()), ("lang", pa.string()), ("first", pa.string()), ("terms", pa.list_(pa.string()))]
            + [("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("docs", pa.list_(pa.int64()))]
        )

        def spill() -> Iterator[pa.RecordBatch]:
            rows = list(_run(counts, seen, shards))
            for at in range(0, len(rows), 256):
                columns = zip(*rows[at : at + 256])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
            counts.clear()
            seen.clear()

        counts, seen, held, read = defaultdict(Counter), defaultdict(Counter), 0, 0
        for batch in batches:
            texts = batch.column(0).cast(pa.binary())
            for text, lang, source in zip(texts, batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text, group = text.as_py(), (lang, source)
                found, distinct = counts[group], set()
                held -= len(found)
                for terms in _terms(text):
                    found.update(terms)
                    distinct.update(terms)
                seen[group].update(distinct)
                held += len(found)
                read += len(text)
                if held >= most_postings or read >= TEXT:
                    yield from spill()
                    held = read = 0
        yield from spill()

    return docs.select("text", "lang", "source").mapInArrow(build, CHUNKS)


def _merged(chunks: Iterator[tuple]) -> Iterator[tuple[str, str, str, int, int]]:
    """Postings in order, from chunks that come in the order of their first terms.

    Only chunks that overlap are open at a time: about one for each run.
    """
    heap = []
    for number, chunk in enumerate(chunks):
        lang, first, *columns = chunk
        while heap and heap[0][:2] < (lang, first):
            yield from _pop(heap)
        rest = zip(*columns)
        term, source, n, docs = next(rest)
        heapq.heappush(heap, (lang, term, source, number, n, docs, rest))
    while heap:
        yield from _pop(heap)


def _pop(heap: list[tuple]) -> Iterator[tuple[str, str, str, int, int]]:
    lang, term, source, number, n, docs, rest = heap[0]
    yield lang, term, source, n, docs
    following = next(rest, None)
    if following is None:
        heapq.heappop(heap)
    else:
        heapq.heapreplace(heap, (lang, *following[:2], number, *following[2:], rest))


def frequencies(docs: DataFrame, least_docs: int = 10, most_postings: int = POSTINGS) -> DataFrame:
    """``lang, term, sources, counts`` of the terms in at least ``least_docs`` documents of their language."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[tuple]:
            for batch in batches:
                for row in range(batch.num_rows):
                    yield tuple(column[row].as_py() for column in batch.columns)

        def kept() -> Iterator[tuple]:
            key, counts, n_docs = None, {}, 0
            for lang, term, source, n, docs in _merged(chunks()):
                if (lang, term) != key:
                    if n_docs >= least_docs:
                        yield *key, list(counts), list(counts.values())
                    key, counts, n_docs = (lang, term), {}, 0
                counts[source] = counts.get(source, 0) + n
                n_docs += docs
            if n_docs >= least_docs:
                yield *key, list(counts), list(counts.values())

        types = [pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
        rows = kept()
        while block := [row for _, row in zip(range(10_000), rows)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), types)], ["lang", "term", "sources", "counts"])

    runs = index(docs, shards, most_postings).repartitionById(shards, F.col("shard")).sortWithinPartitions("lang", "first")
    return runs.drop("shard").mapInArrow(merge, "lang string, term string, sources array<string>, counts array<long>")


def _shares(counts: np.ndarray, total: np.ndarray | int, size: int) -> np.ndarray:
    """Smoothed shares in billionths, rounded down, plus one; exact while totals are below 9e15."""
    rest, whole, found = counts + 2, total + 2 * size, 0
    for _ in range(3):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest = rest % whole
    return found + 1


def _differ(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Language:
    """The sources of one language, with their numbers of words in kept terms, and the number of those terms."""

    def __init__(self, sources: dict[str, int], size: int):
        self.sources, self.size = sorted(sources), size
        self.totals = np.array([sources[source] for source in self.sources], np.int64)
        #: What any two sources differ by in a term that neither holds.
        absent = _shares(np.zeros(len(sources), np.int64), self.totals, size) if size else np.zeros(len(sources), np.int64)
        self.unseen = _differ(absent[:, None], absent) if size else np.zeros((len(sources), len(sources)), np.int64)


def _corrections(languages: dict[str, Language], most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that stream by add to each pair of sources, and the terms by which a source stands out most."""
    sums: dict[str, np.ndarray] = {}
    best: dict[tuple[str, str], list[tuple[int, str]]] = defaultdict(list)
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for name in dict.fromkeys(langs):
            language = languages[name]
            of_lang = batch.filter(pa.array(langs == name))
            n_sources = len(language.sources)
            step = max(1, CELLS // n_sources)
            total = sums.setdefault(name, np.zeros((n_sources, n_sources), np.int64))
            for at in range(0, of_lang.num_rows, step):
                block = of_lang.slice(at, step)
                held = block.column(2)
                owner = np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy())
                source = pc.index_in(held.flatten(), pa.array(language.sources)).to_numpy()
                counts = np.zeros((len(held), n_sources), np.int64)
                counts[owner, source] = block.column(3).flatten().to_numpy()
                p = _shares(counts, language.totals, language.size)
                q = _shares(counts.sum(axis=1), int(language.totals.sum()), language.size)[:, None]
                for a in range(n_sources):
                    total[a] += _differ(p[:, a : a + 1], p).sum(axis=0) - len(held) * language.unseen[a]
                values = np.where((counts > 0) & (p > q), _differ(p, q), -1)
                terms = block.column(1)
                for a, item in enumerate(language.sources):
                    column = values[:, a]
                    least = np.partition(column, -most)[-most] if len(column) > most else 0
                    near = np.flatnonzero(column >= max(least, 0))
                    found = zip((-column[near]).tolist(), terms.take(pa.array(near)).to_pylist())
                    best[name, item] = heapq.nsmallest(most, [*best[name, item], *found])
    rows = [
        (name, a, "pair", b, value)
        for name, total in sums.items()
        for a, row in zip(languages[name].sources, total.tolist())
        for b, value in zip(languages[name].sources, row)
        if a != b
    ]
    rows += [(name, a, "term", term, -value) for (name, a), found in best.items() for value, term in found]
    for at in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows[at : at + 10_000])], ["lang", "source", "part", "item", "value"])


def audit(docs: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for ``docs`` (text, lang, source).

    Part ``pair`` holds a source's divergence from every other source of its language, part
    ``term`` the ``most_terms`` terms that it uses more than its language and that add most
    to its divergence from it.  Values are in billionths; ranks go from the highest down.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    found = stored(frequencies(docs, least_docs), "frequencies")
    held = found.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("p"))
    totals = held.groupBy("lang", F.col("p.sources").alias("source")).agg(F.sum("p.counts").alias("n"))
    groups = docs.select("lang", "source").distinct()
    # One row for each source; the result has one for every pair of them.
    known = groups.join(totals, ["lang", "source"], "left").fillna(0, "n").collect()
    sizes = dict(found.groupBy("lang").count().collect())
    by_lang: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, source, n in known:
        by_lang[lang][source] = n
    languages = {lang: Language(sources, sizes.get(lang, 0)) for lang, sources in by_lang.items()}

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                language = languages[lang]
                others = [n for n, other in enumerate(language.sources) if other != source]
                values = language.size * language.unseen[language.sources.index(source)][others]
                items = [language.sources[n] for n in others]
                same = [pa.repeat(pa.scalar(value), len(others)) for value in (lang, source, "pair")]
                yield pa.RecordBatch.from_arrays([*same, pa.array(items, pa.string()), pa.array(values)], ["lang", "source", "part", "item", "value"])

    schema = "lang string, source string, part string, item string, value long"
    pairs = groups.mapInArrow(unseen, schema)
    streamed = found.mapInArrow(lambda batches: _corrections(languages, most_terms, batches), schema)
    values = pairs.unionByName(streamed).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= most_terms))
