"""Segment reports: bucket labels, upsell rate per segment, standout segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensia.functions.buckets import SEGMENT_BUCKETS, Buckets, bucket_column
from propensia.functions.text import segment_text

# Dimensions reported by segment_rates, in report order.  Bucketed dimensions
# come from SEGMENT_BUCKETS; the others are taken as decimal or cleaned text.
SEGMENT_DIMENSIONS = (
    "age_group",
    "contract_group",
    "binding_status",
    "smartphone_brand",
    "available_gb",
    "has_special_offer",
    "is_loyalty_member",
)


def contract_buckets(contracts: DataFrame, key: str = "account_id", buckets: tuple[Buckets, ...] = SEGMENT_BUCKETS) -> DataFrame:
    """One row per contract with its right-closed bucket labels."""
    return contracts.select(F.col(key), *[bucket_column(b) for b in buckets])


def _segment_values(contracts: DataFrame, label: str) -> DataFrame:
    """Long form (dimension, segment, label): one row per contract and dimension."""
    pairs = [F.struct(F.lit(b.name).alias("dimension"), bucket_column(b).alias("segment")) for b in SEGMENT_BUCKETS]
    pairs.append(F.struct(F.lit("smartphone_brand").alias("dimension"), segment_text("smartphone_brand").alias("segment")))
    for c in ("available_gb", "has_special_offer", "is_loyalty_member"):
        pairs.append(F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("segment")))
    return contracts.select(F.col(label).alias("_label"), F.inline(F.array(*pairs)))


def bucket_spine(spark: SparkSession, buckets: tuple[Buckets, ...] = SEGMENT_BUCKETS) -> DataFrame:
    """Every bucket label of every bucketed dimension (a fixed, tiny table)."""
    rows = [(b.name, label) for b in buckets for label in b.labels]
    schema = T.StructType([T.StructField("dimension", T.StringType()), T.StructField("segment", T.StringType())])
    return spark.createDataFrame(rows, schema)


def segment_rates(contracts: DataFrame, label: str = "has_done_upselling") -> DataFrame:
    """Contracts and upsell rate per (dimension, segment) in one scan.

    The seven group-bys share one pass: each contract yields one row per
    dimension and a single aggregate groups them, with map-side partial
    aggregation so only (dimension, segment) partials are shuffled.  Null keys
    are dropped; every bucket label appears, empty ones with count 0.
    """
    long_form = _segment_values(contracts, label).where(F.col("segment").isNotNull())
    rates = long_form.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("contracts"), F.avg("_label").alias("upsell_rate")
    )
    spine = bucket_spine(contracts.sparkSession)
    filled = rates.join(F.broadcast(spine), ["dimension", "segment"], "full_outer")
    return filled.select(
        "dimension",
        "segment",
        F.coalesce(F.col("contracts"), F.lit(0).cast("bigint")).alias("contracts"),
        F.col("upsell_rate"),
    )


def standout_segments(rates: DataFrame, overall_rate, lift: float = 1.2) -> DataFrame:
    """Best non-empty segment per dimension when its rate beats ``lift`` x overall.

    ``rates`` has one row per (dimension, segment) and is small (bounded by the
    number of distinct segment values), so the per-dimension window is cheap.
    ``overall_rate`` is a Column (for example a scalar subquery) or a float.
    """
    from pyspark.sql.window import Window

    overall = overall_rate if not isinstance(overall_rate, (int, float)) else F.lit(float(overall_rate))
    w = Window.partitionBy("dimension").orderBy(F.col("upsell_rate").desc(), F.col("segment").asc())
    best = (
        rates.where((F.col("contracts") > 0) & F.col("upsell_rate").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .withColumn("overall_rate", overall)
    )
    return best.where(F.col("upsell_rate") > F.lit(lift) * F.col("overall_rate")).select(
        "dimension",
        "segment",
        "upsell_rate",
        "contracts",
        "overall_rate",
        (F.col("upsell_rate") / F.col("overall_rate")).alias("ratio"),
    )
