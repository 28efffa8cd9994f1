"""Sinks: partition-window refresh and versioned tables behind latest views."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Full rebuild: replace the whole partitioned table at ``path``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path)


def refresh_partitions(
    spark: SparkSession,
    recomputed: DataFrame,
    path: str,
    partition_col: str,
    lo: dt.date,
    hi: dt.date,
) -> DataFrame:
    """Rebuild the partitions with ``lo <= value < hi``; leave all others untouched.

    ``recomputed`` holds the new rows of the window.  One dynamic-overwrite
    write replaces exactly the window partitions that have rows; a window
    partition that is stored but has no rows any more is overwritten with an
    empty partition, so it ends with no rows.  Partitions outside the window
    are never written.
    """
    in_window = (F.col(partition_col) >= F.lit(lo)) & (F.col(partition_col) < F.lit(hi))
    fresh = recomputed.where(in_window)
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    stored = spark.read.parquet(path)
    # Partition values come from the directory listing; this is a tiny list.
    stored_values = {r[0] for r in stored.where(in_window).select(partition_col).distinct().collect()}
    fresh_values = {r[0] for r in fresh.select(partition_col).distinct().collect()}
    empty = fresh.drop(partition_col).limit(0)
    for value in sorted(stored_values - fresh_values):
        empty.write.mode("overwrite").parquet(f"{path}/{partition_col}={value.isoformat()}")
    return spark.read.parquet(path)


def identifier(text: str) -> str:
    """A catalog identifier for free text; different texts never share one.

    Lower-case letters and digits stay, any other character becomes ``_<its hex code>_``,
    since catalogs ignore case.
    """
    return re.sub(r"[^a-z0-9]", lambda found: f"_{ord(found[0]):x}_", text) or "_"


def publish_version(
    spark: SparkSession, rows: DataFrame, database: str, model: str, version: int, location: str
) -> str:
    """Store one model version as table ``<model>_v<version>`` in the new folder ``location``; repoint the view.

    The model's view (named after the model) is created or replaced only when
    ``version`` is the highest version stored for the model; a table that
    holds the view's name is replaced by the view.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = identifier(model)
    table = f"{name}_v{int(version)}"
    rows.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    spark.sql(f"CREATE TABLE `{database}`.`{table}` USING parquet LOCATION '{location}'")
    versions = [
        int(m.group(1))
        for t in spark.catalog.listTables(database)
        if (m := re.fullmatch(re.escape(name) + r"_v(\d+)", t.name)) and t.tableType != "VIEW"
    ]
    if int(version) >= max(versions):
        existing = [t for t in spark.catalog.listTables(database) if t.name == name]
        if existing and existing[0].tableType != "VIEW":
            spark.sql(f"DROP TABLE `{database}`.`{name}`")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM `{database}`.`{table}`")
    return table
