"""Packing documents into full training sequences from their length histogram.

Documents are first cut where they exceed a sequence.  The plan then works on the number of
pieces of each length alone: longest first, pieces go to the sequences that are shortest so
far, and sequences with the same content are one pattern with a count.  A piece that no
sequence has room for fills the shortest one, and what is left of it is placed later by its
new length.  So the pieces cut are mostly short ones, long texts stay whole, and all
sequences are full: the last few, whose lengths are powers of two, need no padding either.
Patterns are joined back to the pieces by length and rank.

A null text is an empty document: its end token only.  Repeated rows are packed one by one,
and a null id is kept.  An empty table gives no pieces.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from propensia.llm.columns import free_name
from propensia.llm.encoding import encoder, narrow
from propensia.llm.scratch import stored
from propensia.operators.ordered import numbered

#: How token ids are kept.
ID = np.dtype("<u2")


def encoded(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text and its end token, two bytes each, instead of the text."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        end = np.array([end_id], "<u4").tobytes()
        return pa.array([narrow(ids + end) for ids in encoder(tokenizer).encode(texts.to_pylist())], pa.binary())

    return docs.withColumn(into, encode(F.col(text))).drop(*({text} - {into}))


def plan(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length, at most ``room`` long.

    Each place is (length, first rank, how many, start, ids, first sequence, offset): of the
    pieces of that length with the ranks from the first one on, the ids from ``start`` on go
    to the sequences from the first one on, one each, at the offset.
    """
    total = sum(length * n for length, n in counts.items())
    patterns = [(-room, 0, total // room, 0)] if total >= room else []  # free ids (negative), first sequence, how many, ids used
    sequence = total // room
    for bit in range(room.bit_length()):
        if total % room >> bit & 1:
            patterns.append((-(1 << bit), sequence, 1, 0))
            sequence += 1
    heapq.heapify(patterns)
    waiting = defaultdict(list)
    for length, n in counts.items():
        waiting[length].append((length, 0, n, 0))
    places = []
    for length in range(room, 0, -1):
        for whole, rank, left, start in waiting.pop(length, []):
            while left:
                free, sequence, there, used = heapq.heappop(patterns)
                n, ids = min(left, there), min(length, -free)
                places.append((whole, rank, n, start, ids, sequence, used))
                if ids < length:
                    waiting[length - ids].append((whole, rank, n, start + ids))
                if ids < -free:
                    heapq.heappush(patterns, (free + ids, sequence, n, used + ids))
                if n < there:
                    heapq.heappush(patterns, (free, sequence + n, there - n, used))
                rank, left = rank + n, left - n
    return places


def pack(docs: DataFrame, room: int = 2048, ids: str = "ids") -> DataFrame:
    """``docs`` with an array ``pieces`` of (start, length, sequence_id, offset), in order; they cover all of ``ids``."""
    row, size = free_name("_row", docs.columns), F.octet_length(ids) / ID.itemsize
    docs = stored(docs.withColumn(row, F.monotonically_increasing_id()), "token-ids")
    cuts = docs.select(F.col(row).alias("row"), size.cast("long").alias("size")).filter("size > 0")
    cut = cuts.select("row", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(room).cast("long"))).alias("begin"))
    cut = stored(cut.select("row", "begin", F.least(F.col("size") - F.col("begin"), F.lit(room)).alias("whole")), "lengths")
    ranked = numbered(cut, ["whole", "row", "begin"], "at")
    counts = dict(cut.groupBy("whole").count().collect())  # at most ``room`` lengths
    before, firsts = 0, []
    for whole in sorted(counts):
        firsts.append((whole, before))
        before += counts[whole]
    first_at = dict(firsts)
    rows = [(whole, first_at[whole] + rank, n, *rest) for whole, rank, n, *rest in plan(counts, room)]
    places = docs.sparkSession.createDataFrame(
        rows, "whole long, first long, n long, start long, length long, sequence long, offset long"
    )
    here = (ranked["whole"] == places["whole"]) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("first") + F.col("n"))
    piece = F.struct(
        (F.col("begin") + F.col("start")).alias("start"),
        "length",
        (F.col("sequence") + F.col("at") - F.col("first")).alias("sequence_id"),
        "offset",
    )
    # A document has few pieces besides those that fill a sequence each.
    placed = ranked.join(places, here).groupBy("row").agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
    return docs.join(placed.withColumnRenamed("row", row), row, "left").drop(row)


def checksums(ids: Column, pieces: Column) -> Column:
    """The CRC-32 of each piece's ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("array<long>")
    def compute(ids: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        found = []
        for raw, begin, n in zip(ids, starts.to_pylist(), lengths.to_pylist()):
            values = np.frombuffer(raw.as_buffer(), ID).astype("<u4")
            found.append([zlib.crc32(values[a : a + b]) for a, b in zip(begin, n)])
        return pa.array(found, pa.list_(pa.int64()))

    return compute(ids, pieces["start"], pieces["length"])


def sequences(packed: DataFrame, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The training sequences: ``sequence_id``, ``n_tokens``, the ``doc_ids`` in order, and the ``ids``, two bytes each."""
    width = ID.itemsize
    pieces = packed.select(
        F.col(key).alias("doc_id"),
        F.explode(F.transform("pieces", lambda p: p.withField("ids", F.substring(ids, width * p["start"] + 1, width * p["length"])))).alias("p"),
    )
    found = pieces.groupBy("p.sequence_id").agg(
        F.sum("p.length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("p.offset", "doc_id", "p.ids"))).alias("parts")
    )
    joined = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return found.select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))
