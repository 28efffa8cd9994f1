"""Resampling a corpus towards a target distribution by hashed word n-grams.

A document's features are its runs of one to three consecutive words; each falls into a
bucket by its CRC-32.  A bucket gains weight the more often the target texts hold it
compared with the corpus.  A document's weight is the sum over its features; adding noise
that depends on its id alone and taking the highest scores draws documents without
replacement, in proportion to the weights' exponentials.

The checksum of a byte string is the exclusive or of one contribution for each byte, which
depends on the byte and its distance from the end, and of a constant for the length.  With
those contributions in a table, the features of many texts are hashed in a few array
operations.  Features longer than the table are hashed in blocks that are folded together.

A null text, or one without words, has no features and weight 0.  Repeated rows get equal
weights, and equal scores if their ids are equal; a null id counts as empty text.  An empty
corpus gives an empty result; with an empty target every bucket is judged by the corpus alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from propensia.llm.columns import free_name
from propensia.llm.scratch import stored
from propensia.operators.ordered import numbered

#: Distances from the end that the table of contributions covers.
REACH = 256
#: Most words in a feature.
ORDERS = 3
#: Bytes of text that are hashed at once.
SLICE = 1 << 18
ONES = np.uint32(0xFFFFFFFF)


def _after_zero_byte(register: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (register >> np.uint32(8)) ^ table[register & np.uint32(0xFF)]


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a byte adds at each distance, the register after so many zero bytes, and what its bytes become ``REACH`` later."""
    one = np.array([zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32)
    adds, start = [one], [np.array([ONES])]
    for _ in range(REACH):
        adds.append(_after_zero_byte(adds[-1], one))
        start.append(_after_zero_byte(start[-1], one))
    far = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(REACH):
        far = _after_zero_byte(far, one)
    return np.concatenate(adds[:REACH]), np.concatenate(start), far


ADDS, START, FAR = _tables()


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each ``data[start:end]``; no span is empty."""
    blocks = (ends - starts - 1) // REACH + 1
    last = np.cumsum(blocks) - 1
    first = last - blocks + 1
    # Whole blocks are counted from the end of a span, so only its first one may be shorter.
    to = np.repeat(ends, blocks) - REACH * (np.repeat(last, blocks) - np.arange(last[-1] + 1))
    size = np.full(len(to), REACH)
    size[first] = to[first] - starts
    head = np.cumsum(size) - size
    at = np.arange(head[-1] + size[-1])
    distance = np.repeat(head + size - 1, size) - at
    at += np.repeat(to - size - head, size)
    folded = np.bitwise_xor.reduceat(ADDS[(distance << 8) | data[at]], head)
    register = folded[first] ^ START[size[first]]
    long, step = np.flatnonzero(blocks > 1), 1
    while len(long):
        value = register[long]
        moved = FAR[0][value & 255] ^ FAR[1][value >> 8 & 255] ^ FAR[2][value >> 16 & 255] ^ FAR[3][value >> 24]
        register[long] = moved ^ folded[first[long] + step]
        step += 1
        long = long[blocks[long] > step]
    return register ^ ONES


def _word_bytes() -> np.ndarray:
    """Lower-case letters, digits and all bytes beyond ASCII as they are, capitals in lower case, zero for any other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[: ord("0")] = table[ord("9") + 1 : ord("A")] = table[ord("Z") + 1 : ord("a")] = table[ord("z") + 1 : 128] = 0
    return table


WORD_BYTES = _word_bytes()


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Word bytes with zeros between words, where rows begin, their numbers, and how many leading words were seen before.

    Texts are taken together up to ``SLICE`` bytes.  Longer ones are cut between words, and
    each part begins with the last words of the one before it.
    """
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1)
        if end > row + 1 or offsets[end] - offsets[row] <= SLICE:
            yield WORD_BYTES[data[offsets[row] : offsets[end]]], offsets[row:end] - offsets[row], np.arange(row, end), 0
        else:
            at, stop, seen, n_seen = offsets[row], offsets[end], np.empty(0, np.uint8), 0
            while at < stop:
                cut = min(at + SLICE, stop)
                while cut < stop and WORD_BYTES[data[cut]]:
                    gaps = np.flatnonzero(WORD_BYTES[data[cut : min(cut + SLICE, stop)]] == 0)
                    cut = cut + gaps[0] if len(gaps) else min(cut + SLICE, stop)
                part = np.concatenate([seen, WORD_BYTES[data[at:cut]]])
                yield part, np.zeros(1, np.int64), np.array([row]), n_seen
                begins = np.flatnonzero((part != 0) & (np.concatenate([[0], part[:-1]]) == 0))[-(ORDERS - 1) :]
                n_seen = len(begins)
                seen = np.append(part[begins[0] :], np.uint8(0)) if n_seen else np.empty(0, np.uint8)
                at = cut
        row = end


def features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The row and bucket of each feature, those of one word first, and how many those are."""
    for part, row_starts, rows, n_seen in _slices(texts):
        inside = part != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        filled = row_starts[row_starts < len(part)]
        begins[filled] = inside[filled]
        at, word = np.flatnonzero(inside), np.cumsum(begins)
        n = int(word[-1]) if len(word) else 0
        if n == n_seen:
            continue
        joined = np.full(len(at) + n, ord(" "), np.uint8)
        joined[np.arange(len(at)) + word[at] - 1] = part[at]
        at = np.flatnonzero(begins)
        starts = np.cumsum(inside)[at] - 1 + np.arange(n)
        ends = np.append(starts[1:] - 1, len(joined) - 1)
        owner = rows[np.searchsorted(row_starts, at, "right") - 1]
        found = []
        for order in range(1, ORDERS + 1):
            last = np.arange(max(n_seen, order - 1), n)
            last = last[owner[last] == owner[last - order + 1]]
            if len(last):
                found.append((owner[last], crc32_of_spans(joined, starts[last - order + 1], ends[last]) % np.uint32(buckets)))
        yield np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), len(found[0][0])


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (one column) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket, _ in features(batch.column(0), buckets):
                total += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():  # one row a bucket
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares of the target and of the corpus."""
    n, corpus_total, target_total = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = (target + 1.0) * (corpus_total + n) / ((corpus + 1.0) * (target_total + n))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that depends on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def scored(
    docs: DataFrame, target: DataFrame, buckets: int = 10_000, seed: int = 42, text: str = "text", key: str = "doc_id", into: str = "importance"
) -> DataFrame:
    """``docs`` with a struct ``into``: ``n_words``, ``n_features``, ``weight`` and ``score``.

    ``target`` holds the texts to resemble, in its column ``text``.
    """
    table = gains(bucket_counts(docs.select(text), buckets), bucket_counts(target.select(text), buckets)).astype(float)

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        n_words, n_features, weight = (np.zeros(len(texts), np.int64) for _ in range(3))
        for row, bucket, n in features(texts, buckets):
            n_words += np.bincount(row[:n], minlength=len(texts))
            n_features += np.bincount(row, minlength=len(texts))
            weight += np.bincount(row, table[bucket], len(texts)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(x) for x in (n_words, n_features, weight)], ["n_words", "n_features", "weight"])

    weighed = docs.withColumn(into, weigh(F.col(text)))
    return weighed.withColumn(into, F.col(into).withField("score", F.col(f"{into}.weight") + noise(F.col(key), seed)))


def draw(rows: DataFrame, percent: int = 5, least_words: int = 20, key: str = "doc_id", into: str = "importance") -> DataFrame:
    """``rows`` with a ``rank`` from 1 for the highest scores, null for documents that aren't drawn.

    ``percent`` of the documents of ``least_words`` or more are drawn, rounded down; equal scores go by the smaller key.
    """
    fit = rows.filter(F.col(f"{into}.n_words") >= least_words)
    at = free_name("_place", rows.columns)
    placed = numbered(fit, [F.desc(f"{into}.score"), F.asc_nulls_last(key)], at)
    drawn = fit.count() * percent // 100
    placed = placed.withColumn("rank", F.when(F.col(at) < drawn, F.col(at) + 1)).drop(at)
    others = rows.filter(F.col(f"{into}.n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return placed.unionByName(others)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The drawn documents, with all their columns; the texts of others aren't moved."""
    row, into = free_name("_row", docs.columns), free_name("_importance", docs.columns)
    kept = stored(docs.withColumn(row, F.monotonically_increasing_id()), "corpus")
    weighed = stored(scored(kept.select(row, key, text), target.select(F.col(text)), text=text, key=key, into=into).drop(text), "weights")
    drawn = draw(weighed, percent, key=key, into=into).filter("rank IS NOT NULL").select(row)
    return kept.join(drawn, row, "left_semi").drop(row)
