"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned on a bounded sample so that the signs of the rotated components make
balanced binary codes.  Every vector's code is cut into pieces, and each piece is a table
in which equal pieces meet.  Pairs that meet are compared by cosine of the original vectors
in double precision, so no link is wrong; a link is missed only if the codes differ in
every piece.

Vectors link only within an equal label that isn't null and with vectors of their own
length; each length has its own rotation.  Vectors that are null, zero, or hold a null or
non-finite component link with nothing.  An empty table gives an empty result.  Equal
vectors are compared once and counted as often as they occur.  Crowded table entries are
compared in blocks, one pair of blocks to a task, and only counts and joining links are
passed on.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from propensia.llm.components import components
from propensia.llm.scratch import stored

#: Vectors from which the rotation is learned.
SAMPLE = 10_000
BITS = 64
PIECE_BITS = 8
ROUNDS = 50
BLOCK = 1024


def learn_rotation(sample: np.ndarray, bits: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and a projection whose signs are balanced codes with little quantisation error."""
    mean = sample.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(sample - mean, rowvar=False).reshape(sample.shape[1], -1))
    axes = axes[:, np.argsort(values)[::-1][:bits]]
    projected = (sample - mean) @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    return mean, axes @ turn


def _joining(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, a row it is linked to, so that these links join all that are joined."""
    parent, seen = np.arange(len(linked)), ~linked.any(axis=1)
    while not seen.all():
        queue = [int(np.argmin(seen))]
        seen[queue[0]] = True
        while queue:
            node = queue.pop()
            new = np.flatnonzero(linked[node] & ~seen)
            parent[new], seen[new] = node, True
            queue += new.tolist()
    return parent


def _links_of(usable: DataFrame, length: int, least: float) -> tuple[DataFrame, DataFrame]:
    """Distinct vectors of one length with their smallest id and number of copies, and the links between them."""
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    sampled = usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").collect()
    sample = np.array([row[0] for row in sampled], float)
    mean, rotation = learn_rotation(sample / np.linalg.norm(sample, axis=1, keepdims=True), min(BITS, length))

    @F.pandas_udf("array<int>")
    def code(embeddings: pd.Series) -> pd.Series:
        values = np.stack(embeddings).astype(float)
        signs = (values / np.linalg.norm(values, axis=1, keepdims=True) - mean) @ rotation > 0
        return pd.Series(list(np.packbits(signs, axis=1).astype(np.int32)))

    coded = stored(classes.withColumn("code", code("embedding")), "vector-codes")
    met = coded.select("*", F.posexplode("code").alias("table", "piece"))
    crowds = met.groupBy("label", "table", "piece").agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("long")
    placed = met.join(crowds, ["label", "table", "piece"]).withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(group["embedding"]).astype(float)
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        linked = values @ values.T >= least
        np.fill_diagonal(linked, False)
        block, codes, table = group["block"].to_numpy(), np.stack(group["code"]), int(group["table"].iloc[0])
        if (block != block[0]).any() or (group["other"] != group["block"]).any():
            linked &= block[:, None] != block  # pairs within a block are compared by that block's own task
        a, b = np.nonzero(linked)
        linked[a, b] = (codes[a, :table] != codes[b, :table]).all(axis=1)  # each pair counts in the first table where it meets
        ids = group["id"].to_numpy()
        found = pd.DataFrame({"id": ids, "near": ids[_joining(linked)], "n": linked @ group["copies"].to_numpy()})
        return found[linked.any(axis=1)]

    links = stored(
        paired.groupBy("label", "table", "piece", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .applyInPandas(compare, "id long, near long, n long"),
        "vector-links",
    )
    return coded.drop("code"), links


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id`` for ``vectors`` (vec_id, embedding, label), linked from cosine ``least`` on."""
    vectors = stored(vectors.select("vec_id", "embedding", "label"), "vectors")
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.filter(fit & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    # Vectors of different lengths come from different models and have no cosine; there is a length for each model.
    sizes = usable.groupBy(F.size("embedding").alias("n")).agg(F.count("*").alias("vectors"))
    lengths = [row.n for row in sizes.filter("vectors > 1").orderBy("n").collect()]
    if not lengths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = [_links_of(usable.filter(F.size("embedding") == length), length, least) for length in lengths]
    coded, links = (reduce(DataFrame.unionByName, tables) for tables in zip(*found))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    joined = components(links.select("id", "near")).withColumnRenamed("node", "id")
    classes = coded.join(counts, "id", "left").join(joined, "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    known = vectors.join(classes, ["label", "embedding"], "left")
    return known.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
