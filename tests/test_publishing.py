"""Published model versions, and the refresh of a window of months."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from propensia.plans import ingest
from propensia.sources import sinks
from pyspark.sql import functions as F


def test_similar_model_names_stay_apart_and_the_highest_version_is_shown(spark, tmp_path):
    names = ["up-sell", "up_sell", "Up-sell", "up-sell_v2", ""]
    assert len({sinks.identifier(name).lower() for name in names}) == len(names)
    for step, (name, version) in enumerate([("up-sell", 2), ("up_sell", 5), ("up-sell", 1), ("up-sell", 10)]):
        rows = spark.createDataFrame([(name, version)], "model string, model_version int")
        sinks.publish_version(spark, rows, "publishing_test", name, version, str(tmp_path / str(step)))
        shown = spark.table(f"publishing_test.`{sinks.identifier('up-sell')}`").first()
        assert tuple(shown) == ("up-sell", 10 if step == 3 else 2)
    assert tuple(spark.table(f"publishing_test.`{sinks.identifier('up_sell')}`").first()) == ("up_sell", 5)


def test_publishing_again_keeps_earlier_results_readable(spark):
    first = ingest.publish_latest_scores(spark, data_dir("sf0.001"))
    again = ingest.publish_latest_scores(spark, data_dir("sf0.001"))
    assert first.count() == again.count() > 0
    assert ingest.score_database(spark, data_dir("sf0.001")) != ingest.score_database(spark, data_dir("odd"))


def _files(table) -> set[tuple[dt.date, str]]:
    return {tuple(row) for row in table.select("billing_month", F.input_file_name()).distinct().collect()}


def test_a_refresh_writes_only_the_months_of_its_window(spark):
    root, june = data_dir("sf0.001"), dt.date(2024, 6, 1)
    before = _files(ingest.build_monthly_usage(spark, root))
    after = _files(ingest.refresh_usage_window(spark, root, "2024-06-01", "2024-07-01"))
    assert {month for month, _ in before ^ after} == {june}
    assert {month for month, _ in after} == {month for month, _ in before}
