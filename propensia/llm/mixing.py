"""Mixing sources to target weights.

Each source's words form one long stream, cut into blocks of one length.  The mix is a
series of output shards.  Each shard draws how many blocks it takes from each source
(multinomially, given what is left of every source's target, so that the totals meet the
targets).  A source's n-th block in the mix is found through a pseudorandom permutation of
its block numbers, a new one for every pass over the source, so all blocks are used
equally often, give or take one.  A shard's blocks are shuffled the same way.  The same seed
gives the same mix.

Null and empty texts have size 0 and nothing is taken from them.  Rows are told apart by a
number, so ids may be null.  A null source is a source of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from propensia.llm.columns import free_name, words
from propensia.llm.running import running_start
from propensia.llm.scratch import stored
from propensia.llm.substring_dedup import WORD

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 256
SHARD_BLOCKS = 1 << 16


def targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Shares of the total size by weight; no source gives more than ``most`` times its size."""
    caps = [float(most * size) for size in sizes]
    share, full = [0.0] * len(sizes), set()
    while len(full) < len(sizes):
        left = sum(sizes) - sum(caps[i] for i in full)
        rest = [i for i in range(len(sizes)) if i not in full]
        total = sum(weights[i] for i in rest)
        share = [caps[i] if i in full else left * weights[i] / total for i in range(len(sizes))]
        over = {i for i in rest if share[i] > caps[i]}
        if not over:
            break
        full |= over
    return [caps[i] if i in full else share[i] for i in range(len(sizes))]


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key, by a Feistel network on the index's bits."""
    half = np.uint64(1) * ((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    low = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = value >> half, value & low
        for step in range(4):
            mixed = (right + key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step)) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        value = np.where(todo, (left << half) | right, value)
        todo &= value >= size.astype(np.uint64)
    return value.astype(np.int64)


def source_plan(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and the number of blocks that each shard takes from each.

    ``sizes`` has one row per source: source, source_size.  Both tables are made on the
    driver: they hold a row per source, and per source and 65,536 blocks of output.
    """
    spark = sizes.sparkSession
    rows = sizes.orderBy(F.col("source").asc_nulls_last()).collect()
    size = [row.source_size for row in rows]
    share = targets(size, [weights[i % len(weights)] for i in range(len(rows))])
    length = [max(1, -(-n // max(1, -(-n // BLOCK_WORDS)))) for n in size]
    blocks = [-(-n // step) for n, step in zip(size, length)]
    # Whole passes take every block; the last, partial pass takes blocks up to the target, the last one in part.
    passes = [int(t // n) if n else 0 for t, n in zip(share, size)]
    rest = [round(t - p * n) for t, p, n in zip(share, passes, size)]
    slots = np.array([p * b + -(-r // step) for p, b, r, step in zip(passes, blocks, rest, length)], np.int64)
    table = [
        (i, row.source, size[i], share[i], length[i], blocks[i], int(slots[i]), (rest[i] - 1) % length[i] + 1 if rest[i] else length[i])
        for i, row in enumerate(rows)
    ]
    draw, left, used, shards, shard = np.random.default_rng(seed), slots.copy(), np.zeros_like(slots), [], 0
    while left.sum():
        taken = draw.multivariate_hypergeometric(left, min(SHARD_BLOCKS, int(left.sum())), method="marginals")
        begin = np.cumsum(taken) - taken
        shards += [(shard, int(i), int(used[i]), int(taken[i]), int(begin[i]), int(taken.sum())) for i in np.flatnonzero(taken)]
        shard += 1
        left, used = left - taken, used + taken
    plan = "source_no int, source string, source_size long, target double, block_words long, n_blocks long, n_slots long, last_words long"
    return spark.createDataFrame(table, plan), spark.createDataFrame(shards, "shard int, source_no int, first long, n long, begin long, shard_blocks long")


def mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source", seed: int = 7, row: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The measured documents (row, doc_id, size, source_size, target), and what the mix takes.

    The second table has a row for each part of a document in a block of the mix: row, shard,
    place (the block's, from 0 in the whole mix), pass, at (first word) and n (words).  ``row`` names a column that numbers the rows; without it,
    they are numbered here.
    """
    measured = stored(
        docs.select(
            (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
            F.col(key).cast("long").alias("doc_id"),
            F.col(source).cast("string").alias("source"),
            F.size(words(F.col(text))).cast("long").alias("size"),
        ),
        "sizes",
    )
    sources, shards = source_plan(measured.groupBy("source").agg(F.sum("size").alias("source_size")), seed=seed)
    measured = measured.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    nameless = measured.withColumn("nameless", F.when(F.col("doc_id").isNull(), F.col("row")))
    placed = running_start(nameless, "source_no", F.col("size"), ["doc_id", "nameless"], "start").filter("size > 0")
    parts = placed.withColumn(
        "block", F.explode(F.sequence(F.expr("start div block_words"), F.expr("(start + size - 1) div block_words")))
    ).select("row", "source_no", "block", "start", "size", "block_words")

    @F.pandas_udf("long")
    def shuffled(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    slots = (
        shards.join(sources, "source_no")
        .withColumn("rank", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)))
        .withColumn("pass", F.expr("rank div n_blocks"))
        .select(
            "source_no",
            "shard",
            (F.col("shard").cast("long") * SHARD_BLOCKS + shuffled(F.expr("begin + rank - first"), "shard_blocks", F.col("shard").cast("long") + seed)).alias("place"),
            "pass",
            shuffled(F.col("rank") % F.col("n_blocks"), "n_blocks", F.col("pass") * 1_000_003 + F.col("source_no") + seed).alias("block"),
            F.when(F.col("rank") == F.col("n_slots") - 1, F.col("last_words")).otherwise(F.col("block_words")).alias("most"),
        )
    )
    begin = F.greatest("start", F.col("block") * F.col("block_words"))
    end = F.least(F.col("start") + F.col("size"), F.col("block") * F.col("block_words") + F.col("most"))
    taken = slots.join(parts, ["source_no", "block"]).select("row", "shard", "place", "pass", (begin - F.col("start")).alias("at"), (end - begin).alias("n"))
    return measured.select("row", "doc_id", "size", "source_size", "target"), taken.filter("n > 0")


def mixed_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mix as rows of ``docs``: one for each unbroken part of a document that a pass takes for a shard.

    Rows are in the order of the mix, shard by shard, so any stretch of them is mixed.
    A pass that takes a whole document gives its row unchanged; other rows hold a part of
    the text, in a column of the same name.
    """
    parts, row = free_name("parts", docs.columns), free_name("row", docs.columns)
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    taken = stored(mix(numbered, text, key, source, row=row)[1], "mix")
    n_blocks = taken.agg(F.coalesce(F.max("place") + 1, F.lit(1))).first()[0]
    taken = taken.groupBy(F.col("row").alias(row)).agg(
        F.array_sort(F.collect_list(F.struct("shard", "pass", "at", "n", "place"))).alias(parts)
    )

    @F.pandas_udf("array<struct<text:string,place:long>>")
    def extract(texts: pd.Series, taken: pd.Series) -> pd.Series:
        return pd.Series([list(_runs(value, rows)) for value, rows in zip(texts, taken)], dtype=object)

    # Partitions are equal stretches of the mix, so their number doesn't change its order.
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.col(f"`{parts}`.place")
    mixed = numbered.join(taken, row).withColumn(parts, F.explode(extract(F.col(text), F.col(parts)))).withColumn(text, F.col(f"`{parts}`.text"))
    placed = mixed.repartitionById(n_parts, F.floor(place * n_parts / n_blocks).cast("int")).sortWithinPartitions(place, row)
    return placed.select(*docs.columns)


def _runs(text: str, taken: list[dict]) -> Iterator[dict]:
    runs: list[list] = []
    for part in taken:
        if runs and runs[-1][0] == (part["shard"], part["pass"]) and runs[-1][2] == part["at"]:
            runs[-1][2] += part["n"]
        else:
            runs.append([(part["shard"], part["pass"]), part["at"], part["at"] + part["n"], part["place"]])
    places = [match.span() for match in WORD.finditer(text)]
    for _, first, end, place in runs:
        yield {"text": text if end - first == len(places) else text[places[first][0] : places[end - 1][1]], "place": place}
