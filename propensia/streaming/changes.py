"""Streaming change feed: upserts and deletes applied to the contract table.

The feed is read with Structured Streaming in arrival order.  Each micro-batch
is folded into the contract state with the merge rule of
:mod:`propensia.operators.changes` (per account the latest ``changed_at`` wins,
ties to the larger ``change_id``).  Because that rule is an order-free
``max_by``, a late change older than one already applied has no effect and a
re-delivered change has none either.

State is a versioned table: batch ``k`` reads the newest committed version
before ``k``, merges the batch and writes version ``k``, then records the
commit.  A batch that is replayed after a stop (Structured Streaming re-runs
the last uncommitted batch with the same id and data) recomputes the same
version from the same predecessor, so restarts neither lose nor double-apply
changes.  Each version is read back from storage, so lineage never grows.
The state keeps deleted accounts as tombstones with their version, so an older
upsert arriving later cannot bring them back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensia.operators.changes import CONTRACT_NAMES, IMAGE_COLUMNS, winning_changes
from propensia.sources.schemas import CONTRACT_CHANGES

EPOCH = dt.datetime(1970, 1, 1)


def _state_rows(contracts: DataFrame) -> DataFrame:
    """Base contracts as state rows, older than any change."""
    return contracts.select(
        "account_id",
        F.lit("upsert").alias("op"),
        F.lit(EPOCH).cast("timestamp").alias("changed_at"),
        F.lit(-1).cast("bigint").alias("change_id"),
        *IMAGE_COLUMNS,
    )


def fold(state: DataFrame, winners: DataFrame) -> DataFrame:
    """Merge per-account winners into the state with the same winner rule."""
    cols = ["account_id", "op", "changed_at", "change_id", *IMAGE_COLUMNS]
    return winning_changes(state.select(*cols).unionByName(winners.select(*cols))).select(*cols)


class ChangeState:
    """Versioned contract state under ``root``: ``versions/batch=<k>`` and ``commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/commits")
        except Exception:
            return None

    def latest_before(self, batch_id: int) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        row = commits.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()
        return None if row[0] is None else int(row[0])

    def latest(self) -> int | None:
        return self.latest_before(1 << 62)

    def version(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/versions/batch={batch_id}")

    def initialise(self, contracts: DataFrame) -> None:
        """Store the base contracts as version -1 unless a version exists."""
        if self.latest() is None:
            self.write(-1, _state_rows(contracts))

    def write(self, batch_id: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/versions/batch={batch_id}")
        commit = self.spark.createDataFrame([(batch_id,)], T.StructType([T.StructField("batch_id", T.LongType())]))
        commit.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/commit={batch_id}")

    def contracts(self) -> DataFrame:
        """The current contract table: surviving accounts with the eleven columns."""
        latest = self.latest()
        return self.version(latest).where(F.col("op") == "upsert").select(*CONTRACT_NAMES)


def apply_batch(state: ChangeState):
    """The ``foreachBatch`` function that folds one micro-batch into ``state``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        previous = state.latest_before(batch_id)
        winners = winning_changes(batch.dropDuplicates(["change_id"]))
        state.write(batch_id, fold(state.version(previous), winners))

    return run


def run_change_stream(
    spark: SparkSession,
    source_dir: str,
    contracts: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Consume all change files now in ``source_dir``; return the contract table.

    ``contracts`` (one row per account) seeds the state the first time.  The
    query runs with an available-now trigger, so it stops when the feed is
    consumed; start it again later to consume newer files from the checkpoint.
    """
    state = ChangeState(spark, state_dir)
    state.initialise(contracts)
    stream = (
        spark.readStream.schema(CONTRACT_CHANGES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    query = (
        stream.writeStream.foreachBatch(apply_batch(state))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.contracts()
