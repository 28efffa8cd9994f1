"""Boosted trees: splits against a plain search, growth in steps and over blocks, saving, early stopping."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from propensia.operators.metrics import ranking_metrics
from propensia.plans import store

FEATURES = ["a", "b", "flag"]
PLAIN = {"row_subsample": 1.0, "feature_subsample": 1.0, "min_rows_per_node": 3}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up accounts whose label depends on two of three features; some values are missing."""
    rng = np.random.default_rng(7)
    a, b, flag = rng.integers(0, 30, 1500), rng.integers(0, 12, 1500), rng.integers(0, 2, 1500)
    label = rng.random(1500) < 1 / (1 + np.exp(2.5 - a / 10 - flag))
    data = [(i, int(y), None if i % 50 == 0 else float(v), float(w), int(f)) for i, (y, v, w, f) in enumerate(zip(label, a, b, flag))]
    return spark.createDataFrame(data, "account_id long, has_done_upselling int, a double, b double, flag int")


def test_changed_inputs_start_a_new_run(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    before = store.fingerprint(spark, [str(tmp_path / "t")], 1)
    assert before == store.fingerprint(spark, [str(tmp_path / "t")], 1) != store.fingerprint(spark, [str(tmp_path / "t")], 2)
    spark.range(4).write.mode("append").parquet(str(tmp_path / "t"))
    assert before != store.fingerprint(spark, [str(tmp_path / "t")], 1)
