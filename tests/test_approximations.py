"""Queries with an allowed error, checked against brute-force exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from propensia.plans import evaluation, features, synthesis
from propensia.sources import tables
from tests.conftest import data_dir

ROOT = "sf0.01"


def test_approx_distinct_within_five_percent(spark):
    root = data_dir(ROOT)
    for r in features.approx_distinct_customers(spark, root).collect():
        exact = tables.load_table(spark, root, r.tbl).select(r.column_name).where(F.col(r.column_name).isNotNull()).distinct().count()
        assert abs(r.approx_distinct - exact) <= 0.05 * exact


def test_approx_usage_quantiles_rank_bounds(spark):
    root = data_dir(ROOT)
    usage = tables.account_usage(spark, root).where(F.col("used_gb").isNotNull())
    for r in features.approx_usage_quantiles(spark, root).collect():
        month = usage.where(F.col("billing_month") == r.billing_month)
        m = month.count()
        below = month.where(F.col("used_gb") < r.value).count()
        at_or_below = month.where(F.col("used_gb") <= r.value).count()
        assert month.where(F.col("used_gb") == r.value).count() > 0
        assert below <= (r.q + 0.01) * m and at_or_below >= (r.q - 0.01) * m


def test_approx_quantile_flags_rank_and_flags(spark):
    root = data_dir(ROOT)
    out = features.approx_quantile_flags(spark, root).persist()
    first = out.first()
    contracts = tables.contracts(spark, root)
    usage = features.usage_features(spark, root)
    for values, threshold, q in (
        (contracts.select(F.col("gross_mrc").alias("x")), first.p75_gross_mrc, 0.75),
        (contracts.join(usage, "account_id").select(F.col("used_gb_avg").alias("x")), first.p25_used_gb_avg, 0.25),
    ):
        xs = values.where(F.col("x").isNotNull())
        n = xs.count()
        exact_rank = q * (n - 1)
        lo = xs.where(F.col("x") < threshold).count()
        hi = xs.where(F.col("x") <= threshold).count() - 1
        assert lo <= exact_rank + 0.01 * n and hi >= exact_rank - 0.01 * n
    wrong = out.join(contracts.select("account_id", "gross_mrc"), "account_id").where(
        F.col("is_high_value") != F.coalesce(F.col("gross_mrc") > F.col("p75_gross_mrc"), F.lit(False)).cast("int")
    )
    assert wrong.count() == 0


def test_binned_auc_within_tolerance(spark):
    root = data_dir(ROOT)
    exact = {(r.model, r.model_version, r.split): r.roc_auc for r in evaluation.roc_auc(spark, root).collect()}
    for r in evaluation.binned_roc_auc(spark, root).collect():
        assert abs(r.roc_auc_approx - exact[(r.model, r.model_version, r.split)]) <= 0.005


def _within(share: float, p: float, n: int) -> bool:
    return abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_generated_usage_shares(spark):
    panel = synthesis.generate_usage_panel(spark, data_dir(ROOT))
    accounts = tables.contracts(spark, data_dir(ROOT)).count()
    n = panel.count()
    assert n == 4 * accounts
    roam = panel.agg(F.avg("has_used_roaming")).first()[0]
    assert _within(roam, 0.3, n)
    top_band = panel.where(F.col("used_gb") >= 15.05).count() / n
    assert _within(top_band, 0.25 * (70 - 15.05) / 55, n)


def test_generated_interactions_half_of_customers(spark):
    root = data_dir(ROOT)
    out = synthesis.generate_interactions(spark, root)
    customers = tables.contracts(spark, root).select("customer_id").distinct().count()
    chosen = out.select("customer_id").distinct().count()
    assert chosen == customers // 2
    per = out.groupBy("customer_id").count()
    one = per.where(F.col("count") == 1).count() / chosen
    assert _within(one, 0.6, chosen)
    assert out.groupBy("customer_id", "type_subtype").count().where(F.col("count") > 1).count() == 0
    n_rows = out.count()
    assert _within(out.where(F.col("n") == 1).count() / n_rows, 0.5, n_rows)


def test_planted_label_rate(spark):
    out = synthesis.plant_upsell_label(spark, data_dir(ROOT))
    n = out.count()
    stats = out.agg(F.avg("label").alias("rate"), F.avg("weight").alias("w")).first()
    assert _within(stats.rate, 0.07, n)
