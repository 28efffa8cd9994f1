"""Jobs over the stored models: the same rows whatever ran before, and scores that agree with each other."""

from __future__ import annotations

import os

import pytest
from propensia.operators import features
from propensia.operators.metrics import ranking_metrics
from propensia.sources import tables


def test_later_rows_take_the_percentiles_and_medians_of_earlier_ones(spark):
    """Made-up contracts: later ones cost more and lack most values."""
    columns = (
        "account_id long, customer_id string, age int, contract_lifetime_days int, remaining_binding_days int, has_special_offer int, "
        "is_loyalty_member int, available_gb int, gross_mrc double, smartphone_brand string, has_done_upselling int"
    )
    first = spark.createDataFrame([(i, f"c{i}", 20 + 5 * i, 100 * i, 10 * i, i % 2, 1, 5, 10.0 * i, "x", 0) for i in range(1, 5)], columns)
    later = spark.createDataFrame([(1, "c1", None, None, None, None, None, None, None, None, None), (9, None, 30, 1, 1, 0, 0, 1, 33.0, "x", 1)], columns)
    usage = spark.createDataFrame([], "account_id long, billing_month date, used_gb double, has_used_roaming int")
    contacts = spark.createDataFrame([], "customer_id string, type_subtype string, n int, days_since_last int")
    state = features.feature_state(first, usage)
    rows = {r.account_id: r for r in features.fill_medians(features.model_input(later, usage, contacts, state=state), state).collect()}
    # Medians of 25, 30, 35, 40 and so on; whole numbers are truncated.  The 75th percentile of the charges is 32.5.
    old = rows[1]
    assert (old.age, old.contract_lifetime_days, old.remaining_binding_days, old.has_special_offer, old.is_loyalty_member) == (32, 250, 25, 0, 1)
    assert (old.available_gb, old.gross_mrc, old.is_high_value, rows[9].is_high_value) == (0, 25.0, 0, 1)
