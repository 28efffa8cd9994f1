"""The long-form exploration summary against the reports it is made of."""

from __future__ import annotations

from conftest import data_dir
from propensia.plans import reports


def test_summary_holds_the_rows_of_its_reports(spark):
    root = data_dir("sf0.001")
    rows = reports.exploration_summary(spark, root).collect()
    assert len({(r.section, r.tbl, r.item, r.metric) for r in rows}) == len(rows)

    listed = {(r.tbl, r.item, r.metric) for r in rows if r.section == "distinct_values"}
    assert listed == {(r.tbl, r.value, "value") for r in reports.distinct_values(spark, root).collect()}

    balance = reports.class_balance(spark, root).first()
    assert {r.metric: r.value for r in rows if r.section == "class_balance"}["positives"] == balance.positives

    found = {(r.item, r.metric): r.value for r in rows if r.section == "target_correlations"}
    for row in reports.target_correlations(spark, root).collect():
        assert (found[row.column_name, "corr"], found[row.column_name, "rank"]) == (row["corr"], row["rank"])
