"""Packing documents into as few fixed-length training sequences as possible.

The plan is made from the number of pieces of each length alone, so its cost doesn't
depend on the number of documents.  Long lengths are put in groups of equally many pieces
and rounded up to the longest of their group; the best mix of the few combinations that
fit a sequence is found by linear programming; actual pieces then take the places of
their group, and everything else goes, longest first, where the least room remains.

A null text is an empty document: its end token only.  Repeated rows are packed one by
one.  An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from propensia.llm.encoding import encoder, narrow
from propensia.llm.running import running_start
from propensia.llm.scratch import stored

#: Numbers of groups that are tried: with few, lengths are rounded up further; with many, more is lost between combinations.
GROUPS = (3, 4, 7)
#: Pieces longer than a third of a sequence are planned by combinations, of two at most.
MOST = 2
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def pieces(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, text: str = "text", key: str = "doc_id", keep_ids: bool = True
) -> DataFrame:
    """Every document's token ids and end token, cut after each ``length`` ids.

    The ids themselves take two bytes each; without ``keep_ids`` they are null.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc"], encoder(tokenizer).encode(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), narrow(part) if keep_ids else None))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).mapInPandas(encode, PIECES)


def best_combinations(sizes: list[int], demand: list[int], room: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of groups, with how often to use each, that hold ``demand`` in the fewest sequences.

    Solves the linear program by the simplex method and rounds down.
    """
    k = len(sizes)
    fits = [c for n in range(1, MOST + 1) for c in combinations_with_replacement(range(k), n) if sum(sizes[g] for g in c) <= room]
    table = np.array([np.bincount(c, minlength=k) for c in fits], float)
    basis = [fits.index((g,) * (room // sizes[g])) for g in range(k)]
    for _ in range(100 * k):
        inverse = np.linalg.inv(table[basis].T)
        gain = table @ inverse.sum(axis=0)
        best = int(gain.argmax())
        if gain[best] <= 1 + 1e-9:
            break
        use, step = inverse @ np.array(demand, float), inverse @ table[best]
        with np.errstate(divide="ignore", invalid="ignore"):
            basis[int(np.where(step > 1e-9, use / step, np.inf).argmin())] = best
    use = np.linalg.inv(table[basis].T) @ np.array(demand, float)
    return [(fits[b], int(n + 1e-6)) for b, n in zip(basis, use) if n >= 1 - 1e-6]


def plan(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length: length, first rank, how many, first sequence, offset.

    Pieces of one length are ranked from 0; those from the first rank on go to the
    sequences from the first one on, one each, at the offset.  Of the plans for different
    numbers of groups, the one with the fewest sequences is taken.
    """
    return min((_plan(counts, room, groups) for groups in GROUPS), key=lambda found: found[0])[1]


def _plan(counts: dict[int, int], room: int, n_groups: int) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    places, taken, free, sequences = [], defaultdict(int), defaultdict(list), 0

    def place(size: int, n: int, first: int, used: int) -> None:
        places.append((size, taken[size], n, first, used))
        taken[size] += n

    # Groups of equally many long pieces, as [length, count] from the longest.
    long = sorted((size for size in counts if n_groups and size * (MOST + 1) > room), reverse=True)
    total, seen, groups = sum(counts[size] for size in long), 0, [[] for _ in range(n_groups)]
    for size in long:
        left = counts[size]
        while left:
            group = seen * n_groups // total
            n = min(left, -(-(group + 1) * total // n_groups) - seen)
            groups[group].append([size, n])
            seen, left = seen + n, left - n
    groups = [group for group in groups if group]
    if groups:
        for combination, n in best_combinations([g[0][0] for g in groups], [sum(x[1] for x in g) for g in groups], room):
            parts = [(sequences, n, 0)]  # first sequence, how many, ids used
            sequences += n
            for group in combination:
                filled = []
                for first, left, used in parts:
                    while left:
                        size, there = groups[group][0]
                        m = min(left, there)
                        place(size, m, first, used)
                        filled.append((first, m, used + size))
                        first, left = first + m, left - m
                        groups[group][0][1] -= m
                        if not groups[group][0][1]:
                            groups[group].pop(0)
                parts = filled
            for first, m, used in parts:
                free[room - used].append((first, m))
    for size in sorted(counts, reverse=True):
        left = counts[size] - taken[size]
        while left:
            space = min((s for s, parts in free.items() if s >= size and parts), default=None)
            if space is None:
                n = -(-left // (room // size))
                free[room].append((sequences, n))
                sequences, space = sequences + n, room
            first, n = free[space].pop()
            m = min(n, left)
            place(size, m, first, room - space)
            free[space - size].append((first, m))
            if n > m:
                free[space].append((first + m, n - m))
            left -= m
    return sequences, places


def pack(cut: DataFrame, room: int = 2048) -> DataFrame:
    """``cut`` (doc_id, piece, length and any others) with each piece's ``sequence_id`` and ``offset``."""
    spark = cut.sparkSession
    cut = stored(cut.withColumn("row", F.monotonically_increasing_id()), "pieces")
    ranked = stored(running_start(cut.select("row", "length"), "length", F.lit(1), ["row"], "rank"), "ranks")
    counts = {row["length"]: row["count"] for row in ranked.groupBy("length").count().collect()}  # at most ``room`` rows
    places = spark.createDataFrame(plan(counts, room), "size long, first long, n long, sequence long, offset long")
    here = (F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("n"))
    # The plan has a few places for each of at most ``room`` lengths.
    placed = ranked.join(F.broadcast(places), here).select(
        "row", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )
    return cut.join(placed, "row").drop("row")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``n_tokens``, the ``doc_ids`` in order, and their token ``ids``, two bytes each."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    found = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return found.select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"), joined.alias("ids"))
