"""Where the ready-made jobs keep the tables they write.

Tables written for one input folder live under
``<output dir>/<name of the input folder>-<short hash of its path>/<table>``
so that runs over different inputs never meet.  Every write makes a new version
in a folder of its own; earlier versions stay, so plans that read one keep working.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from propensia.session import output_dir


def location(spark: SparkSession, root: str, *parts: str) -> str:
    """The folder of a stored table; a URI gives the same one from any working directory."""
    full = root.rstrip("/") if "://" in root else os.path.abspath(root)
    tag = os.path.basename(full) + "-" + hashlib.sha1(full.encode()).hexdigest()[:8]
    return output_dir(spark, tag, *parts)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return it, read back."""
    version = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return df.sparkSession.read.parquet(version)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def fingerprint(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """A digest of the files under ``paths`` (name, size and time of change) and of ``settings``."""
    hadoop, found = spark.sparkContext._jvm.org.apache.hadoop.fs, []
    for path in paths:
        folder = hadoop.Path(path)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr((sorted(found), settings)).encode()).hexdigest()[:16]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path`` whose write has ended; ``FileNotFoundError`` if there is none."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [str(s.getPath()) for s in files.listStatus(folder)] if files.exists(folder) else []
    ended = [v for v in versions if files.exists(hadoop.Path(f"{v}/_SUCCESS"))]
    if not ended:
        raise FileNotFoundError(path)
    return spark.read.parquet(max(ended))
