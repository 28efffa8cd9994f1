"""Hand-computed edge cases on tiny tables built in the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from propensia.functions.buckets import AGE_GROUP, flag, left_closed_bands, right_closed
from propensia.functions.hashing import uniform
from propensia.functions.text import canonical_brand, normalize_topic, segment_text, topic_column
from propensia.operators import metrics as M
from propensia.operators import profile as P
from propensia.operators import segments as S
from propensia.operators.features import INDICATOR_BRANDS, percentile_of
from propensia.operators.synth import generate_usage_panel


def test_uniform_hash_check_value(spark):
    got = spark.range(1).select(uniform(42, "split", F.lit(7)).alias("u")).first()["u"]
    assert got == pytest.approx(0.9192722000880167, abs=1e-15)


def test_right_closed_age_buckets(spark):
    df = spark.createDataFrame([(0,), (1,), (30,), (31,), (101,), (None,)], "age int")
    got = [r[0] for r in df.select(right_closed("age", AGE_GROUP.edges, AGE_GROUP.labels)).collect()]
    assert got == [None, "18-30", "18-30", "31-45", None, None]


def test_binding_flags_and_bands(spark):
    df = spark.createDataFrame([(-1,), (0,), (89,), (90,)], "d int")
    rows = df.select(
        flag(F.col("d") < 0).alias("out"), flag((F.col("d") >= 0) & (F.col("d") < 90)).alias("soon")
    ).collect()
    assert [(r.out, r.soon) for r in rows] == [(1, 0), (0, 1), (0, 1), (0, 0)]
    ages = spark.createDataFrame([(34,), (35,), (54,), (55,), (None,)], "age int")
    bands = ages.select(*[c.alias(n) for n, c in left_closed_bands("age", (35, 55), ("y", "m", "s")).items()]).collect()
    assert [(r.y, r.m, r.s) for r in bands] == [(1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    got = spark.range(1).select(percentile_of(df, "x", 0.25).alias("a"), percentile_of(df, "x", 0.75).alias("b")).first()
    assert (got.a, got.b) == (1.75, 4.75)


def test_brand_cleanup_and_indicators(spark):
    # Made-up device strings, including a free-text description.
    df = spark.createDataFrame([(" iphone ",), ("SAMSUNG",), ("Huawei",), ("",), (None,), ("Nokia 3310 spare",)], "b string")
    got = [r[0] for r in df.select(canonical_brand("b")).collect()]
    assert got == ["iPhone", "Samsung", "Huawei", None, None, "Nokia 3310 spare"]
    assert INDICATOR_BRANDS == ["OnePlus", "Samsung", "Xiaomi", "iPhone"]


def test_topic_column_names():
    assert topic_column("products&services-tariff-details") == "interactions_products_services_tariff_details"
    assert topic_column("billing-inquiries") == "interactions_billing_inquiries"


def test_duplicate_keys_nulls_equal(spark):
    df = spark.createDataFrame([("a",), (None,), (None,), ("a",)], "k string")
    row = P.duplicate_keys(df, "t", ["k"]).first()
    assert row.extra_key_rows == 2 and row.extra_exact_rows == 2


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1.0,), (10.0,), (11.0,)], "x double")
    rows = P.histogram(df, "x", 10).orderBy("bin").collect()
    assert rows[0]["count"] == 1 and rows[-1]["count"] == 2
    same = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    two = P.histogram(same, "x", 2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r["count"]) for r in two] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1, 0), (1, 1), (1, 0)], "a int, y int")
    rows = {(r.col_a, r.col_b): r.corr for r in P.correlation_matrix(df, ["a", "y"]).collect()}
    assert rows[("a", "y")] is None and rows[("a", "a")] is None and rows[("y", "y")] == pytest.approx(1.0)


def test_segment_rates_keep_empty_buckets_and_drop_null_keys(spark):
    rows = [
        (1, "c1", 25, 100, 10, 0, 0, None, 10.0, "iPhone", 1),
        (2, "c1", None, 100, 10, 0, 0, 10, 10.0, None, 0),
    ]
    schema = (
        "account_id bigint, customer_id string, age int, contract_lifetime_days int, remaining_binding_days int, "
        "has_special_offer int, is_loyalty_member int, available_gb int, gross_mrc double, smartphone_brand string, "
        "has_done_upselling int"
    )
    out = {(r.dimension, r.segment): (r.contracts, r.upsell_rate) for r in S.segment_rates(spark.createDataFrame(rows, schema)).collect()}
    assert out[("age_group", "18-30")] == (1, 1.0)
    assert out[("age_group", "60+")] == (0, None)
    assert ("smartphone_brand", None) not in out and ("available_gb", None) not in out
    assert out[("smartphone_brand", "iphone")] == (1, 1.0)


def test_month_spine_includes_both_ends(spark):
    accounts = spark.createDataFrame([(1,)], "account_id bigint")
    months = [r.billing_month for r in generate_usage_panel(accounts, dt.date(2024, 4, 1), dt.date(2024, 7, 1)).collect()]
    assert sorted(months) == [dt.date(2024, m, 1) for m in (4, 5, 6, 7)]


@pytest.fixture
def tiny_scores(spark):
    labels = [1, 0, 1, 0, 0, 1, 0, 0]
    scores = [0.9, 0.8, 0.8, 0.5, 0.5, 0.5, 0.2, 0.1]
    rows = [("m", 1, "test", i, y, s) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "model string, model_version int, split string, account_id bigint, label int, score double")


def test_auc_and_average_precision(tiny_scores):
    r = M.ranking_metrics(tiny_scores).first()
    assert r.roc_auc == pytest.approx(5 / 6) and r.average_precision == pytest.approx(13 / 18)


def test_confusion_and_targeting(tiny_scores):
    cm = M.confusion_matrix(tiny_scores, 0.5).first()
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (4, 1, 1, 2)
    t = {r.threshold: (r.targeted, r.conversion_rate) for r in M.targeting_table(tiny_scores, (0.5, 0.95)).collect()}
    assert t == {0.5: (6, 0.5)}


def test_threshold_counts_laws(tiny_scores):
    rows = sorted(M.threshold_counts(tiny_scores).collect(), key=lambda r: -r.score)
    assert [(r.tp, r.fp) for r in rows] == [(1, 0), (2, 1), (3, 3), (3, 4), (3, 5)]


def test_roc_curve_drops_equal_steps(spark):
    # Four distinct scores, each holding one negative: equal steps in between.
    rows = [("m", 1, "t", i, 0, s) for i, s in enumerate([0.4, 0.3, 0.2, 0.1])] + [("m", 1, "t", 9, 1, 0.9)]
    df = spark.createDataFrame(rows, "model string, model_version int, split string, account_id bigint, label int, score double")
    pts = [(r.point, r.threshold, r.fpr, r.tpr) for r in M.roc_curve(df).orderBy("point").collect()]
    # 0.4, 0.3 and 0.2 each step one negative, as do their neighbours: all dropped.
    assert pts == [(0, float("inf"), 0.0, 0.0), (1, 0.9, 0.0, 1.0), (2, 0.1, 1.0, 1.0)]


def test_binned_auc_close_to_exact(tiny_scores):
    exact = M.ranking_metrics(tiny_scores).first().roc_auc
    approx = M.binned_roc_auc(tiny_scores).first().roc_auc_approx
    assert abs(exact - approx) <= 0.005


@pytest.mark.parametrize("scale, far", [(1e-9, 1.0), (1.0, 1e12)])
def test_binned_auc_when_one_score_is_far_off(spark, scale, far):
    rng = random.Random(3)
    rows = [("m", 1, "t", i, int(i % 20 == 0), scale * (rng.random() + (i % 20 == 0) * 0.4)) for i in range(4000)]
    rows += [("m", 1, "t", 4000 + i, i % 2, scale * 0.5) for i in range(1000)] + [("m", 1, "t", 9999, 0, far)]
    df = spark.createDataFrame(rows, "model string, model_version int, split string, account_id bigint, label int, score double")
    assert abs(M.ranking_metrics(df).first().roc_auc - M.binned_roc_auc(df).first().roc_auc_approx) <= 0.005


def test_blank_brand_is_a_segment(spark):
    brands = spark.createDataFrame([(" ", 1), ("", 0), (None, 1), ("X", 0)], "smartphone_brand string, has_done_upselling int")
    others = ("age", "contract_lifetime_days", "remaining_binding_days", "available_gb", "has_special_offer", "is_loyalty_member")
    rates = S.segment_rates(brands.withColumns({c: F.lit(None).cast("int") for c in others})).where("dimension = 'smartphone_brand'")
    assert {(r.segment, r.contracts, r.upsell_rate) for r in rates.collect()} == {("", 2, 0.5), ("x", 1, 0.0)}


def test_white_space_around_brands_and_topics(spark):
    row = spark.createDataFrame([("\tSAMSUNG \n", "\nBilling-Inquiries\t")], "brand string, topic string")
    found = row.select(canonical_brand("brand"), normalize_topic("topic"), segment_text("brand")).first()
    assert tuple(found) == ("Samsung", "billing-inquiries", "samsung")
