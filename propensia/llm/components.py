"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from propensia.llm.scratch import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node near it. ``links``: (hi, lo)."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("least").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(least, "hi").filter("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least.select("hi", "least")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in the two columns of ``links``; a component is named by its smallest node.

    The number of rounds grows with the logarithm of a component's size.  Each round is
    written to shared storage, so none is repeated when an executor is lost.
    """
    a, b = links.columns
    current = stored(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(), "links"
    )
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        current = stored(_small_star(_large_star(current)), "links")
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(current.select("lo", "lo").distinct())
