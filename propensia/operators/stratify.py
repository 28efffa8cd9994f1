"""Reproducible stratified splits, folds and class weights.

Membership is decided by a keyed hash of (seed, account_id), so a split does
not depend on partitioning, row order or retried tasks.  Exact per-class quotas
need a rank inside each class; :func:`keyed_rank` computes it with bucketed
running counts instead of a window over the whole class.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.functions.hashing import uniform
from propensia.operators.ordered import keyed_rank


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per label value (a two-row aggregate collected to the driver)."""
    return {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Per-class test sizes: ceil(fraction * n) shared by largest remainder.

    A tie in the remainders goes to the positive class (label 1), then to the
    larger label.
    """
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    total = math.ceil(Fraction(str(test_fraction)) * n)
    quotas = {c: total * k // n for c, k in counts.items()}
    remainders = {c: total * k % n for c, k in counts.items()}
    left = total - sum(quotas.values())
    for c in sorted(counts, key=lambda c: (-remainders[c], -c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_ranks(df: DataFrame, key: str, label: str, seed: int, salt: str) -> DataFrame:
    """Add ``_rank``: 0-based seeded position of each row inside its class."""
    ranked = keyed_rank(df, [label], uniform(seed, salt, F.col(key)), key)
    return ranked.drop("_u")


def stratified_split(
    df: DataFrame, key: str = "account_id", label: str = "has_done_upselling", test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class test quotas."""
    quotas = holdout_quotas(class_counts(df, label), test_fraction)
    ranked = stratified_ranks(df, key, label, seed, "split")
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    return ranked.withColumn("split", F.when(F.col("_rank") < quota, F.lit("test")).otherwise(F.lit("train"))).drop("_rank")


def stratified_folds(
    df: DataFrame, key: str = "account_id", label: str = "has_done_upselling", k: int = 5, seed: int = 42
) -> DataFrame:
    """Add ``fold`` in 1..k; per class, fold sizes differ by at most one."""
    ranked = stratified_ranks(df, key, label, seed, "fold")
    return ranked.withColumn("fold", (F.col("_rank") % F.lit(k) + F.lit(1)).cast("int")).drop("_rank")


def class_weights(df: DataFrame, label: str = "has_done_upselling") -> DataFrame:
    """Weights per mode and class: 'balanced' and 'pos_ratio'."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 0).alias("n0"),
        F.count_if(F.col(label) == 1).alias("n1"),
    )
    def row(mode, cls, rows, weight):
        return F.struct(F.lit(mode).alias("mode"), F.lit(cls).alias("label"), rows.alias("rows"), weight.cast("double").alias("weight"))

    n, n0, n1 = F.col("n"), F.col("n0"), F.col("n1")
    rows = F.array(
        row("balanced", 0, n0, F.when(n0 > 0, n / (F.lit(2.0) * n0))),
        row("balanced", 1, n1, F.when(n1 > 0, n / (F.lit(2.0) * n1))),
        row("pos_ratio", 0, n0, F.when(n0 > 0, F.lit(1.0))),
        row("pos_ratio", 1, n1, F.when(n1 > 0, F.try_divide(n0.cast("double"), n1))),
    )
    return counts.select(F.inline(rows))


def weight_column(df: DataFrame, label: str, mode: str = "balanced", out: str = "weight") -> DataFrame:
    """Attach per-row class weights (a two-value lookup computed once)."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if mode == "balanced":
        w0 = n / (2.0 * n0) if n0 else 0.0
        w1 = n / (2.0 * n1) if n1 else 0.0
    elif mode == "pos_ratio":
        w0, w1 = 1.0, (n0 / n1 if n1 else 0.0)
    else:
        raise ValueError("mode must be 'balanced' or 'pos_ratio'")
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0)))
