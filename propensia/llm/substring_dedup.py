"""Removal of long passages that an earlier document already holds.

Every document is parsed into factors that are looked up among the blocks of all
documents, in the manner of relative Lempel-Ziv parsing.  Factors begin and end where the
content says so (at a change of the smallest 8-word hash in a sliding window), so equal
passages are cut alike wherever they stand.  A factor that equals a block of an earlier
document is a duplicate span as a whole.  Where a passage begins or ends inside a factor,
the factor's windows are compared one by one with those of every block that shares its
smallest hash.  The result is exact: a word goes if and only if it lies in a window of
``window`` words that also occurs in a document with a smaller id.

Null and short texts have no windows and stay as they are, as do rows without an id.
Repeated rows are cut alike.  Word sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from propensia.llm.columns import free_name, words
from propensia.llm.scratch import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words in the hash whose minimum marks the factors.
GRAM = 8
#: Words that are parsed at once.
SLICE = 400_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Hashes:
    """Hashes of any word sequence in an array of word hashes, from running sums."""

    def __init__(self, values: np.ndarray):
        self.unshift, self.sums = np.ones(len(values) + 1, np.uint64), np.zeros(len(values) + 1, np.uint64)
        np.cumprod(np.full(len(values), INVERSE, np.uint64), out=self.unshift[1:])
        np.cumsum(values * np.cumprod(np.full(len(values), BASE, np.uint64)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.unshift[start] + (end - start).astype(np.uint64)
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ (value >> np.uint64(32))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole documents: the first row, word hashes, and the places where documents begin, with the end."""
    column = batch.column("hashes")
    values, offsets = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    offsets = offsets - offsets[0]
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        yield first, values[offsets[first] : offsets[last]].view(np.uint64), offsets[first : last + 1] - offsets[first]
        first = last


def _factors(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The factors of each document: smallest hash, content hash, id, first window and number of windows."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for row, values, starts in _slices(batch):
            if len(values) < window:
                continue
            hashes = Hashes(values)
            at = np.arange(len(values) - GRAM + 1)
            least, span = hashes.of(at, at + GRAM), 1
            while span < window - GRAM + 1:
                step = min(span, window - GRAM + 1 - span)
                least, span = np.minimum(least[:-step], least[step:]), span + step
            at = np.arange(len(least))
            doc = np.searchsorted(starts, at, "right") - 1
            at = at[at + window <= starts[doc + 1]]
            if not len(at):
                continue
            doc, least = doc[at], least[at]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (least[1:] != least[:-1])]))
            size = np.diff(np.append(new, len(at)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(least[new].view(np.int64)),
                    pa.array(hashes.of(at[new], at[new] + size + window - 1).view(np.int64)),
                    pa.array(ids[row + doc[new]]),
                    pa.array((at[new] - starts[doc[new]]).astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                ],
                ["least", "content", "id", "at", "size"],
            )


def _windows(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the factors listed with each document."""
    for batch in batches:
        ids, factors = batch.column("id").to_numpy(), batch.column("factors")
        for row, values, starts in _slices(batch):
            hashes = Hashes(values)
            listed = [(i, f["at"], f["size"]) for i in range(len(starts) - 1) for f in factors[row + i].as_py()]
            doc, at, size = np.array(listed, np.int64).reshape(-1, 3).T
            doc, place = np.repeat(doc, size), np.repeat(at, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            begin = starts[doc] + place
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.of(begin, begin + window).view(np.int64)), pa.array(ids[row + doc]), pa.array(place.astype(np.int32))],
                ["content", "id", "at"],
            )


def duplicate_windows(docs: DataFrame, window: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``id, spans``: for each document, the runs (at, size) of windows that an earlier document also holds."""
    hashed = docs.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.transform(words(F.col(text)), lambda w: F.xxhash64(w)).alias("hashes")
    )
    factors = stored(
        hashed.mapInArrow(lambda b: _factors(window, b), "least long, content long, id long, at int, size int"), "factors"
    )
    blocks = factors.groupBy("least", "content").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    contested = blocks.groupBy("least").agg(F.count("*").alias("n")).filter("n > 1").select("least", F.lit(True).alias("contested"))
    blocks = blocks.join(contested, "least", "left").filter("first < last OR contested")
    known = stored(factors.join(blocks, ["least", "content"]).select("id", "at", "size", "first", "contested"), "known-factors")
    whole = known.filter("first < id").select("id", "at", "size")

    # One document stands for each block whose windows have to be compared one by one.
    partly = known.filter("contested AND first = id").groupBy("id").agg(F.collect_list(F.struct("at", "size")).alias("factors"))
    single = stored(
        hashed.join(partly, "id").mapInArrow(lambda b: _windows(window, b), "content long, id long, at int"), "windows"
    )
    first = single.groupBy("content").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    later = single.join(first, "content").filter("first < id").select("id", "at", F.lit(1).alias("size"))
    return whole.union(later).groupBy("id").agg(F.collect_list(F.struct("at", "size")).alias("spans"))


def covered_words(n: int, spans: list[dict] | None, window: int) -> np.ndarray:
    """Which of a text's ``n`` words lie in a duplicate window."""
    edges = np.zeros(n + 1, np.int64)
    for span in spans if spans is not None else ():
        edges[span["at"]] += 1
        edges[span["at"] + span["size"] + window - 1] -= 1
    return np.cumsum(edges[:-1]) > 0


def cut(text: str, spans: list[dict] | None, window: int) -> tuple[str, int, int]:
    """The text without its duplicate windows, its number of words, and how many of them went.

    What stays keeps its white space; a removed passage leaves one space.
    """
    places = [match.span() for match in WORD.finditer(text)]
    gone = covered_words(len(places), spans, window)
    if not gone.any():
        return text, len(places), 0
    kept, last = [], -2
    for i in np.flatnonzero(~gone).tolist():
        if i == last + 1:
            kept[-1] = (kept[-1][0], places[i][1])
        else:
            kept.append(places[i])
        last = i
    return " ".join(text[a:b] for a, b in kept), len(places), int(gone.sum())


def drop_duplicate_passages(docs: DataFrame, window: int = 50, text: str = "text", key: str = "doc_id", counts: str | None = None) -> DataFrame:
    """``docs`` with duplicate passages cut from ``text``.

    ``counts`` names a struct column to add, with ``n_words`` and ``n_removed``.
    """
    name = free_name("spans", docs.columns)
    spans = duplicate_windows(docs, window, text, key).select(F.col("id").alias(name + "_id"), F.col("spans").alias(name))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = [(None, 0, 0) if value is None else cut(value, s, window) for value, s in zip(texts, spans)]
        return pd.DataFrame(found, columns=["text", "n_words", "n_removed"])

    joined = docs.join(spans, F.col(key) == F.col(name + "_id"), "left").withColumn(name, remove(F.col(text), F.col(name)))
    columns = [F.col(f"{name}.text").alias(text) if column == text else F.col(column) for column in docs.columns]
    if counts:
        columns.append(F.struct(f"{name}.n_words", f"{name}.n_removed").alias(counts))
    return joined.select(*columns)
