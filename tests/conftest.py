"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from propensia.session import OUTPUT_DIR_CONF, build_session

FEEDS = ("contracts", "account_usage", "interactions", "contract_changes", "score_log")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="propensia-tests-")
    session = build_session(
        "propensia-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={OUTPUT_DIR_CONF: os.path.join(scratch, "out"), "spark.sql.warehouse.dir": os.path.join(scratch, "wh")},
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, places) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def rows_equal(df, sql: str, folder: str, places: int = 6) -> tuple[bool, str]:
    """Compare a Spark result with DuckDB's result of ``sql``, ignoring order."""
    con = duck(folder)
    got = df.collect()
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    if cols != df.columns:
        return False, f"columns {df.columns} != {cols}"
    a = sorted((tuple(_norm(x, places) for x in r) for r in got), key=repr)
    b = sorted((tuple(_norm(x, places) for x in r) for r in want), key=repr)
    if a == b:
        return True, ""
    only_a = [r for r in a if r not in set(b)][:3]
    only_b = [r for r in b if r not in set(a)][:3]
    return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}"
