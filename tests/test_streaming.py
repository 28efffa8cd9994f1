"""Streaming jobs equal their batch counterparts, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from propensia.sources import tables
from propensia.sources.schemas import ACCOUNT_USAGE, CONTRACT_CHANGES, CONTRACTS
from propensia.streaming import changes as SC
from propensia.streaming import usage as SU
from tests.conftest import data_dir


def _t(h: int) -> dt.datetime:
    return dt.datetime(2024, 8, 1, h, 0, 0)


def _image(cust: str, age: int):
    return (cust, age, 100, 10, 0, 1, 20, 30.0, "iPhone", 0)


# Made-up contract rows and change events exercising late, tied and repeated changes.
BASE = [(1,) + _image("c1", 30), (2,) + _image("c2", 40), (3,) + _image("c3", 50)]
CHANGES = [
    (10, 1, "upsert", _t(5), _t(6)) + _image("c1", 31) + (None,),
    (11, 2, "delete", _t(5), _t(6)) + (None,) * 10 + ("closed",),
    (12, 4, "upsert", _t(7), _t(8)) + _image("c4", 22) + (None,),
    # Arrives later but took effect earlier: must not override change 10.
    (13, 1, "upsert", _t(4), _t(9)) + _image("c1", 99) + (None,),
    # Same effect time as change 12; the larger change id wins.
    (14, 4, "upsert", _t(7), _t(10)) + _image("c4", 23) + (None,),
    # An old upsert of the deleted account, delivered late: the delete stays.
    (15, 2, "upsert", _t(1), _t(11)) + _image("c2", 41) + (None,),
    # Re-delivery of change 10.
    (10, 1, "upsert", _t(5), _t(6)) + _image("c1", 31) + (None,),
]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, CONTRACT_CHANGES).coalesce(1).write.mode("overwrite").parquet(folder)


def test_change_batch_replay_is_idempotent(spark):
    run = tempfile.mkdtemp(prefix="replay-")
    state = SC.ChangeState(spark, run)
    state.initialise(spark.createDataFrame(BASE, CONTRACTS))
    batch = spark.createDataFrame(CHANGES, CONTRACT_CHANGES)
    apply = SC.apply_batch(state)
    apply(batch, 0)
    first = sorted(tuple(r) for r in state.contracts().collect())
    apply(batch, 0)
    assert sorted(tuple(r) for r in state.contracts().collect()) == first


def test_usage_stream_equals_batch_totals(spark):
    root = data_dir("odd")
    run = tempfile.mkdtemp(prefix="usage-")
    feed = tables.load_table(spark, root, "account_usage")
    cut = feed.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    early = feed.where(F.unix_micros("loaded_at") <= cut)
    late = feed.where(F.unix_micros("loaded_at") > cut)
    early.coalesce(1).write.parquet(os.path.join(run, "landing", "a"))
    SU.run_usage_stream(spark, f"{run}/landing", f"{run}/out", f"{run}/ckpt")
    late.coalesce(1).write.parquet(os.path.join(run, "landing", "b"))
    parts = SU.run_usage_stream(spark, f"{run}/landing", f"{run}/out", f"{run}/ckpt")
    streamed = sorted(tuple(r) for r in SU.monthly_totals(parts).collect())
    batch = sorted(tuple(r) for r in SU.monthly_totals(SU.partials(feed.dropDuplicates(["record_id"]))).collect())
    assert streamed == batch


def test_usage_stream_keeps_record_ids_on_disk(spark):
    run = tempfile.mkdtemp(prefix="usage-state-")
    months = [(i, i % 3, dt.date(2024, 4, 1), 0, 1.5, _t(i)) for i in (1, 2, 3, 4, 2)]  # made-up records, one delivered twice
    spark.createDataFrame(months, ACCOUNT_USAGE).coalesce(1).write.parquet(f"{run}/landing/a")
    before = {name: spark.conf.get(name, None) for name in SU.STATE_ON_DISK}
    parts = SU.run_usage_stream(spark, f"{run}/landing", f"{run}/out", f"{run}/ckpt")
    assert SU.monthly_totals(parts).first()["records"] == 4
    with open(f"{run}/ckpt/offsets/0") as used:
        assert "RocksDBStateStoreProvider" in used.read()
    assert {name: spark.conf.get(name, None) for name in SU.STATE_ON_DISK} == before
