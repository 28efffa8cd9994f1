"""Splits and folds: exact quotas, even folds, independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from propensia.operators.stratify import stratified_folds, stratified_split, holdout_quotas
from propensia.sources import tables
from tests.conftest import data_dir


def test_holdout_quotas_largest_remainder():
    assert holdout_quotas({0: 8, 1: 2}, 0.25) == {0: 2, 1: 1}
    # An exact tie in the remainders goes to the positive class.
    assert holdout_quotas({0: 5, 1: 5}, 0.1) == {0: 0, 1: 1}


def test_split_quotas_and_partition_independence(spark):
    contracts = tables.contracts(spark, data_dir("sf0.01")).select("account_id", "has_done_upselling")
    counts = {r[0]: r[1] for r in contracts.groupBy("has_done_upselling").count().collect()}
    quotas = holdout_quotas(counts, 0.2)
    a = stratified_split(contracts)
    got = {r[0]: r[1] for r in a.where(F.col("split") == "test").groupBy("has_done_upselling").count().collect()}
    assert got == quotas
    shuffled = contracts.repartition(13, "has_done_upselling").sortWithinPartitions(F.rand(3))
    b = stratified_split(shuffled)
    diff = a.join(b.withColumnRenamed("split", "other"), ["account_id", "has_done_upselling"]).where(F.col("split") != F.col("other"))
    assert diff.count() == 0


def test_folds_even_per_class(spark):
    contracts = tables.contracts(spark, data_dir("sf0.01")).select("account_id", "has_done_upselling")
    sizes = stratified_folds(contracts, k=5).groupBy("has_done_upselling", "fold").count().collect()
    for label in (0, 1):
        per = [r["count"] for r in sizes if r["has_done_upselling"] == label]
        assert len(per) == 5 and max(per) - min(per) <= 1
