"""Streaming billing-record feed: running monthly totals and lateness.

Records are read in arrival order with Structured Streaming.  Re-deliveries are
removed with streaming ``dropDuplicates`` on ``record_id``: its state store
remembers every id ever accepted, so a record seen before has no effect however
late the copy arrives.  The ids are kept in RocksDB on the executors' disks, since
they outgrow the heap in a long feed.  No watermark is used, because no record may be dropped
for lateness; late records simply add to their own billing month.

Every micro-batch's accepted records are reduced to partial aggregates per
billing month and account, and written to ``partials/batch=<id>``
(overwritten if the batch is replayed after a stop, so nothing is counted
twice).  Totals are aggregates over all partials, so they are the same however
the feed was cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.sources.schemas import ACCOUNT_USAGE

MICROS_PER_DAY = 86_400_000_000
#: State on disk, with a bound on its memory per executor; a micro-batch saves only what it changed.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for queries started inside; the earlier ones come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def delay_days(billing_month: Column, loaded_at: Column) -> Column:
    """Days (with fractions) from the start (UTC) of the month after ``billing_month`` to ``loaded_at``.

    Both ends are absolute instants, so the result does not depend on the
    session time zone.
    """
    month_end = F.unix_date(F.add_months(billing_month, 1)).cast("long") * F.lit(MICROS_PER_DAY)
    return (F.unix_micros(loaded_at) - month_end) / F.lit(float(MICROS_PER_DAY))


def partials(records: DataFrame, grace_days: float = 7.0) -> DataFrame:
    """Per billing month and account: record counts, volume, roaming, lateness."""
    delay = delay_days(F.col("billing_month"), F.col("loaded_at"))
    return records.groupBy("billing_month", "account_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("used_gb").cast("decimal(38,10)")).alias("sum_used_gb"),
        F.count_if(F.col("has_used_roaming") == 1).alias("roaming_records"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(delay > F.lit(grace_days)).alias("late_records"),
        F.max(delay).alias("max_delay_days"),
    )


def monthly_totals(parts: DataFrame) -> DataFrame:
    """Final per-month totals from partial aggregates of any number of batches."""
    per_account = parts.groupBy("billing_month", "account_id").agg(
        F.sum("records").alias("records"),
        F.sum("sum_used_gb").alias("sum_used_gb"),
        F.sum("roaming_records").alias("roaming_records"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return per_account.groupBy("billing_month").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("sum_used_gb").cast("double").alias("sum_used_gb"),
        F.sum("roaming_records").alias("roaming_records"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def late_report(parts: DataFrame) -> DataFrame:
    """Per month: records, late records, late share and the largest delay."""
    agg = parts.groupBy("billing_month").agg(
        F.sum("records").alias("records"),
        F.sum("late_records").alias("late_records"),
        F.max("max_delay_days").alias("max_delay_days"),
    )
    return agg.select(
        "billing_month", "records", "late_records", (F.col("late_records") / F.col("records")).alias("late_share"), "max_delay_days"
    )


def run_usage_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    grace_days: float = 7.0,
    files_per_batch: int = 1,
) -> DataFrame:
    """Consume all record files now in ``source_dir``; return all partials so far."""
    out_dir = out_dir.rstrip("/")
    stream = (
        spark.readStream.schema(ACCOUNT_USAGE)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
        .dropDuplicates(["record_id"])
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partials(batch, grace_days).write.mode("overwrite").parquet(f"{out_dir}/partials/batch={batch_id}")
        monthly_totals(spark.read.parquet(f"{out_dir}/partials")).write.mode("overwrite").parquet(f"{out_dir}/monthly_totals")

    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    with _settings(spark, STATE_ON_DISK):
        query = writer.start()
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/partials")
