"""Token counts with a cache of counts by content digest.

Each text is reduced to a digest of its content; counts found before for that digest and
tokenizer version are read from the cache, every other distinct text is encoded once,
and its count is appended.  Copies, and texts counted in earlier runs, cost a join.

A null text counts as an empty one.  Repeated rows each get their count, an empty table
gives an empty result, and the input's own columns are kept and never clash with the
helper columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from propensia.llm.columns import free_name
from propensia.llm.encoding import encoder, version

CACHE_SCHEMA = "digest binary, n_tokens long"


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    try:
        counts = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        counts = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at once may both append a digest; their counts are equal.
    return counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` without ``text`` and with the number of tokens of each text in column ``into``.

    ``tokenizer`` is a file that every node has.  ``cache`` is a folder on shared storage;
    it only ever gains files.  No begin, end or other special token is added.
    """
    spark = docs.sparkSession
    path = f"{cache.rstrip('/')}/{version(tokenizer)}"
    digest = free_name("content_digest", [*docs.columns, into])
    content = F.coalesce(F.col(text), F.lit(""))
    key = F.unhex(F.sha2(content, 256))

    @F.pandas_udf("long")
    def encoded_length(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([len(ids) // 4 for ids in encoder(tokenizer).encode(batch)], dtype="int64")

    distinct = docs.select(key.alias("digest"), content.alias("content")).groupBy("digest").agg(F.first("content").alias("content"))
    misses = distinct.join(_read_cache(spark, path), "digest", "left_anti")
    misses.select("digest", encoded_length("content").alias("n_tokens")).write.mode("append").parquet(path)

    counts = _read_cache(spark, path).select(F.col("digest").alias(digest), F.col("n_tokens").alias(into))
    return docs.withColumn(digest, key).drop(text, into).join(counts, digest).drop(digest)
