"""Schema-checked table readers.

Tables live as ``<root>/<name>.parquet``.  ``load_table`` compares the stored
schema (read from the Parquet footers, no data scan) with the declared one and
raises :class:`SchemaMismatch` on any difference in names, order or types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from propensia.sources.schemas import DECLARED, NATURAL_KEYS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Raise unless ``df`` has exactly the declared column names and types."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored schema {got} differs from declared {want}")
    return df


def load_table(spark: SparkSession, root: str, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Read one stored table; raw feeds with a declared schema are checked."""
    df = spark.read.parquet(table_path(root, name))
    schema = declared if declared is not None else DECLARED.get(name)
    if schema is not None:
        check_schema(df, schema, name)
    return df


def load_or_none(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Like :func:`load_table`, but ``None`` when the table is not stored."""
    try:
        return load_table(spark, root, name)
    except Exception as exc:  # the reader raises an analysis error for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated deliveries of a raw feed.

    Rows equal in the feed's natural key are exact copies, so de-duplicating
    on the key alone is enough and shuffles only the key columns' hash.
    """
    return df.dropDuplicates(NATURAL_KEYS[name])


def contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts with repeated deliveries removed: one row per account."""
    return distinct_rows(load_table(spark, root, "contracts"), "contracts")


def account_usage(spark: SparkSession, root: str) -> DataFrame:
    """Billing records with re-deliveries (same record_id) removed."""
    return distinct_rows(load_table(spark, root, "account_usage"), "account_usage")


def interactions(spark: SparkSession, root: str) -> DataFrame:
    """Contact rows as delivered (raw topics; exact repeats still present)."""
    return load_table(spark, root, "interactions")


def score_log(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "score_log")


def contract_changes(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "contract_changes")
