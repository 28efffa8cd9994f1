"""Session helpers: building a session and locating shared storage.

Jobs that persist tables or cut lineage need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; a job
reads it from the session and only picks its own location when the setting is
missing (for example in a local test session).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.propensia.output.dir"


def build_session(
    app_name: str = "propensia",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the jobs in this package.

    Adaptive execution stays on so that joins switch to broadcast only when
    the runtime size is below the threshold, skewed join partitions are split
    and small shuffle partitions are coalesced.  Timestamps are handled in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _warehouse_dir(spark: SparkSession) -> str:
    location = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if location.startswith("file:"):
        location = location[len("file:"):]
    return location.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    ``spark.checkpoint.dir`` wins; when it is unset the folder defaults to a
    ``_checkpoints`` directory under the session's warehouse location.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    location = configured or os.path.join(_warehouse_dir(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(location)
    return spark.sparkContext.getCheckpointDir() or location


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under which the ready-made jobs store their tables.

    Set ``spark.propensia.output.dir`` to choose it; otherwise tables go under
    ``propensia`` in the session's warehouse location.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(_warehouse_dir(spark), "propensia")
    return os.path.join(base, *parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint folder and read back, which ends its lineage."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
