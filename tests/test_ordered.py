"""Buckets and running totals: order is kept, and their input is computed once."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from propensia.operators import metrics as M
from propensia.operators.ordered import quantile_buckets


def test_buckets_never_fall_as_values_rise(spark):
    values = [None, -math.inf, -2.0, 0.0, 0.5, 0.5, 3.0, math.inf, math.nan]
    rows = quantile_buckets(spark.createDataFrame([(v,) for v in values], "x double"), "x", 4).orderBy("x").collect()
    buckets = [r["_bucket"] for r in rows]
    assert buckets == sorted(buckets) and buckets[0] == 0 and len(set(buckets)) > 2
    assert quantile_buckets(spark.createDataFrame([], "x double"), "x").count() == 0


def test_curves_compute_their_scores_once(spark):
    for curve in (M.roc_curve, M.pr_curve):
        computed = spark.sparkContext.accumulator(0)

        @F.udf("double")
        def score(number: int) -> float:
            computed.add(1)
            return number / 100

        rows = spark.range(100).select(F.lit("m").alias("model"), (F.col("id") % 2).alias("label"), score("id").alias("score"))
        assert curve(rows, ["model"]).count() > 1
        assert computed.value == 100
