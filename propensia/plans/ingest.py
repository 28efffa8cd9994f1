"""Ingest and maintenance jobs: clean tables, quarantines, merges, refreshes, publishing.

Every job reads raw feeds with their declared schema (a file whose columns or
types differ fails the job), writes its clean table and quarantine under the
output folder, logs the row counts and returns the stored clean table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import changes as CH
from propensia.plans import store
from propensia.sources import ingest as IN
from propensia.sources import sinks, tables

LOG = logging.getLogger(__name__)


def _write_split(checked: DataFrame, clean, clean_path: str, quarantine_path: str, partition: str | None = None) -> tuple[DataFrame, int, int]:
    checked = checked.persist()
    try:
        valid, invalid = IN.split_checked(checked)
        quarantined = store.write_table(invalid, quarantine_path)
        out = clean(valid)
        if partition:
            sinks.write_partitioned(out, clean_path, partition)
            written = checked.sparkSession.read.parquet(clean_path)
        else:
            written = store.write_table(out, clean_path)
        return written, written.count(), quarantined.count()
    finally:
        checked.unpersist()


def ingest_contracts(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.load_table(spark, root, "contracts")
    written, n_out, n_bad = _write_split(
        IN.contracts_checked(raw), IN.clean_contracts,
        store.location(spark, root, "contracts_clean"), store.location(spark, root, "contracts_quarantine"),
    )
    LOG.info("contracts: read %d rows, wrote %d, quarantined %d", raw.count(), n_out, n_bad)
    return written


def build_monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly usage table (partitioned by billing month) from all records."""
    raw = tables.load_table(spark, root, "account_usage")
    written, n_out, n_bad = _write_split(
        IN.usage_checked(raw), IN.monthly_usage_table,
        store.location(spark, root, "usage_monthly"), store.location(spark, root, "usage_quarantine"), "billing_month",
    )
    LOG.info("account_usage: read %d records, wrote %d account-months, quarantined %d", raw.count(), n_out, n_bad)
    return written


def _usage_columns(df: DataFrame) -> DataFrame:
    return df.select("account_id", "billing_month", "has_used_roaming", "used_gb", "n_records", "last_loaded_at")


def ingest_account_usage(spark: SparkSession, root: str) -> DataFrame:
    return _usage_columns(build_monthly_usage(spark, root))


def refresh_usage_window(
    spark: SparkSession, root: str, min_month: str = "2024-06-01", max_month: str = "2024-08-01"
) -> DataFrame:
    """Recompute the stored monthly usage for ``min_month <= month < max_month``.

    The stored table is built first when it does not exist yet.
    """
    path = store.location(spark, root, "usage_monthly")
    try:
        spark.read.parquet(path).schema
    except Exception:
        build_monthly_usage(spark, root)
    lo, hi = dt.date.fromisoformat(min_month), dt.date.fromisoformat(max_month)
    # Copies of a record share its month, so the window can be cut before they are removed.
    raw = tables.load_table(spark, root, "account_usage").where((F.col("billing_month") >= F.lit(lo)) & (F.col("billing_month") < F.lit(hi)))
    valid, _ = IN.split_checked(IN.usage_checked(raw))
    recomputed = IN.monthly_usage_table(valid)
    return _usage_columns(sinks.refresh_partitions(spark, recomputed, path, "billing_month", lo, hi))


def ingest_interactions(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.load_table(spark, root, "interactions")
    written, n_out, n_bad = _write_split(
        IN.interactions_checked(raw), IN.clean_interactions,
        store.location(spark, root, "interactions_clean"), store.location(spark, root, "interactions_quarantine"),
    )
    LOG.info("interactions: wrote %d rows, quarantined %d", n_out, n_bad)
    return written


def ingest_score_log(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.load_table(spark, root, "score_log")
    written, n_out, n_bad = _write_split(
        IN.scores_checked(raw), IN.clean_scores,
        store.location(spark, root, "scores_clean"), store.location(spark, root, "scores_quarantine"),
    )
    LOG.info("score_log: wrote %d scores, quarantined %d", n_out, n_bad)
    return written


def merge_contract_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change feed to the contracts; write the merged table; log the outcome counts."""
    base = tables.contracts(spark, root)
    winners = CH.winning_changes(tables.contract_changes(spark, root).dropDuplicates(["change_id"]))
    applied = CH.apply_changes(base, winners).persist()
    try:
        counts = {r["change"]: r["n"] for r in applied.groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}
        LOG.info(
            "contract changes: inserted %d, updated %d, deleted %d",
            counts.get("inserted", 0), counts.get("updated", 0), counts.get("deleted", 0),
        )
        merged = applied.where(F.col("change").isin("unchanged", "updated", "inserted")).select(*CH.CONTRACT_NAMES)
        return store.write_table(merged, store.location(spark, root, "contracts_merged"))
    finally:
        applied.unpersist()


def score_database(spark: SparkSession, root: str) -> str:
    """The catalog database for the scores of one input folder."""
    return "propensia_scores_" + store.location(spark, root).rstrip("/").rpartition("-")[2]


def publish_latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Publish every logged model version and return the rows of each model's latest view."""
    database = score_database(spark, root)
    scores = tables.score_log(spark, root).dropDuplicates().persist()
    try:
        versions = sorted((r["model"], r["model_version"]) for r in scores.select("model", "model_version").distinct().collect())
        for model, version in versions:
            rows = scores.where((F.col("model") == model) & (F.col("model_version") == version))
            sinks.publish_version(
                spark, rows, database, model, version,
                store.location(spark, root, "published", f"{sinks.identifier(model)}_v{version}", uuid.uuid4().hex),
            )
    finally:
        scores.unpersist()
    views = sorted({sinks.identifier(m) for m, _ in versions})
    parts = [
        spark.table(f"`{database}`.`{v}`").select("model", "account_id", "model_version", "split", "score", "scored_at")
        for v in views
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INGEST_CONTRACTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM contracts)
SELECT account_id, customer_id, age, contract_lifetime_days, remaining_binding_days, has_special_offer,
       is_loyalty_member, available_gb, gross_mrc,
       CASE lower(trim(smartphone_brand))
            WHEN 'iphone' THEN 'iPhone' WHEN 'samsung' THEN 'Samsung' WHEN 'huawei' THEN 'Huawei'
            WHEN 'xiaomi' THEN 'Xiaomi' WHEN 'oneplus' THEN 'OnePlus'
            ELSE nullif(trim(smartphone_brand), '') END AS smartphone_brand,
       has_done_upselling
FROM d
WHERE NOT coalesce(age IS NOT NULL AND (age < 18 OR age > 100), false)
  AND NOT coalesce(contract_lifetime_days < 0, false)
  AND coalesce(has_special_offer IN (0, 1), false)
  AND coalesce(is_loyalty_member IN (0, 1), false)
  AND coalesce(has_done_upselling IN (0, 1), false)
  AND (available_gb IS NULL OR available_gb IN (0, 10, 20, 30, 40, 50))
  AND NOT coalesce(gross_mrc < 0, false)
"""

INGEST_ACCOUNT_USAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_usage),
v AS (
  SELECT * FROM d
  WHERE day(billing_month) = 1 AND NOT coalesce(used_gb < 0, false)
    AND (has_used_roaming IS NULL OR has_used_roaming IN (0, 1))
)
SELECT account_id, billing_month, max(has_used_roaming) AS has_used_roaming,
       CAST(sum(CAST(used_gb AS DECIMAL(38,10))) AS DOUBLE) AS used_gb,
       count(*) AS n_records, max(loaded_at) AS last_loaded_at
FROM v GROUP BY account_id, billing_month
"""

INGEST_INTERACTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM interactions),
v AS (SELECT customer_id, nullif(lower(trim(type_subtype)), '') AS topic, n, days_since_last FROM d)
SELECT customer_id, topic AS type_subtype, CAST(sum(n) AS BIGINT) AS n, min(days_since_last) AS days_since_last
FROM v WHERE topic IS NOT NULL AND n >= 1
GROUP BY customer_id, topic
"""

INGEST_SCORE_LOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_log),
v AS (SELECT * FROM d WHERE score IS NOT NULL AND score BETWEEN 0 AND 1 AND split IN ('train', 'test')
                         AND trim(model) <> '')
SELECT account_id, model, model_version, split, score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, model, model_version ORDER BY scored_at DESC, score DESC) AS rn
  FROM v
) WHERE rn = 1
"""

MERGE_CONTRACT_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM contracts),
ch AS (SELECT DISTINCT * FROM contract_changes),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ch
  ) WHERE rn = 1
)
SELECT c.* FROM c LEFT JOIN w USING (account_id) WHERE w.account_id IS NULL
UNION ALL
SELECT account_id, customer_id, age, contract_lifetime_days, remaining_binding_days, has_special_offer,
       is_loyalty_member, available_gb, gross_mrc, smartphone_brand, has_done_upselling
FROM w WHERE op = 'upsert'
"""

PUBLISH_LATEST_SCORES_SQL = """
WITH d AS (SELECT DISTINCT * FROM score_log),
top AS (SELECT model, max(model_version) AS v FROM d GROUP BY model)
SELECT d.model, account_id, model_version, split, score, scored_at
FROM d JOIN top ON d.model = top.model AND d.model_version = top.v
"""
