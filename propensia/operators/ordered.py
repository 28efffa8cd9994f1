"""Ordered scans without a single-task window.

Cumulative counts over a sorted column (true/false positives from the top
score down, or a row's rank inside its class) look like a window partitioned by
the group alone.  Such a window sends a whole group - often half the data - to
one task.  The helpers here split each group into order-preserving buckets:

1. every row gets a bucket whose order matches the sort order;
2. a small table of per-bucket totals is turned into per-bucket offsets (a
   window over groups x buckets rows, bounded by the bucket count);
3. the running window then runs inside each (group, bucket) and adds the
   bucket's offset.

Bucket edges for arbitrary values are approximate quantiles (a bounded list).
Values that are already uniform on [0, 1) (keyed hashes) are bucketed by
``floor(u * buckets)``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propensia.session import stored

DEFAULT_BUCKETS = 256


def numbered(rows: DataFrame, order: list[Column | str], into: str) -> DataFrame:
    """``rows`` with their position from 0 in the given order, as column ``into``.

    Ranges of the order are sorted apart from each other; a row's position is its place in
    its range plus the rows in the ranges before it.  Spark samples ``rows`` to find the
    ranges, so they should be cheap to read.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(into, F.monotonically_increasing_id())
    ranges, part = stored(ranges, "ordered"), F.shiftright(F.col(into), 33)
    sizes = ranges.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    # One row for each task that wrote a range.
    before = F.broadcast(sizes.select(F.col("part").alias(f"{into}_part"), F.expr("sum(n) OVER (ORDER BY part) - n").alias(f"{into}_before")))
    placed = ranges.join(before, part == F.col(f"{into}_part"))
    position = F.col(f"{into}_before") + F.col(into).bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn(into, position).drop(f"{into}_part", f"{into}_before")


def quantile_buckets(df: DataFrame, column: str, buckets: int = DEFAULT_BUCKETS, out: str = "_bucket") -> DataFrame:
    """Add an integer bucket column that increases with ``column``.

    Edges are approximate quantiles of the column.  Rows are stored first, so that finding
    edges and whatever follows don't compute them again.  A row's bucket is the number of
    different edges at or below its value, so buckets hold similar numbers of rows whatever
    the distribution.
    """
    df = stored(df, "bucketed")
    x = F.col(column).cast("double")
    edges = df.select(F.percentile_approx(x, [i / buckets for i in range(1, buckets)], 10 * buckets)).first()[0]
    inner = sorted({edge + 0.0 for edge in edges or [] if math.isfinite(edge)})
    if not inner:
        inner = [0.0]
    parted = Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol="_value", outputCol=out, handleInvalid="keep")
    bucket = F.when(F.col("_value").isNull(), 0).otherwise(F.col(out)).cast("int")
    return parted.transform(df.withColumn("_value", x)).withColumn(out, bucket).drop("_value")


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    descending: bool = True,
    bucket_col: str = "_bucket",
    next_cols: list[str] | None = None,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ``order_col`` order per group.

    ``df`` must already carry ``bucket_col``, ordered like ``order_col``.
    Output columns ``cum_<c>`` hold the sums up to and including each row; when
    ``next_cols`` is given, ``next_<c>`` holds that column of the following row
    in the same group (null on the last row).
    """
    next_cols = next_cols or []
    tiebreak = tiebreak or []
    order_dir = (lambda c: F.col(c).desc()) if descending else (lambda c: F.col(c).asc())
    bucket_order = F.col(bucket_col).desc() if descending else F.col(bucket_col).asc()
    keys = group_cols + [bucket_col]

    totals = df.groupBy(*keys).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols],
        *[
            (F.max_by(F.col(c), F.col(order_col)) if descending else F.min_by(F.col(c), F.col(order_col))).alias(
                f"_head_{c}"
            )
            for c in next_cols
        ],
    )
    # Offsets: totals of all earlier buckets in the same group (bounded table).
    wb = Window.partitionBy(*group_cols).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        *[F.coalesce(F.sum(f"_tot_{c}").over(wb), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.lead(f"_head_{c}").over(Window.partitionBy(*group_cols).orderBy(bucket_order)).alias(f"_nexthead_{c}") for c in next_cols],
    )
    joined = df.join(offsets, keys, "inner")
    w = Window.partitionBy(*keys).orderBy(*[order_dir(order_col)] + [F.col(t).asc() for t in tiebreak]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    wn = Window.partitionBy(*keys).orderBy(*[order_dir(order_col)] + [F.col(t).asc() for t in tiebreak])
    out = joined.select(
        *df.columns,
        *[(F.sum(c).over(w) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[F.coalesce(F.lead(c).over(wn), F.col(f"_nexthead_{c}")).alias(f"next_{c}") for c in next_cols],
    )
    return out


def keyed_rank(df: DataFrame, group_cols: list[str], u: Column, key: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """0-based rank of each row within its group by (``u``, ``key``) ascending.

    ``u`` must be uniform on (0, 1) - a keyed hash - so ``floor(u * buckets)``
    is an order-preserving bucket with balanced sizes.  The result depends on
    the data alone, never on partitioning or row order.
    """
    withu = df.withColumn("_u", u).withColumn("_bucket", F.floor(F.col("_u") * F.lit(buckets)).cast("int"))
    withu = withu.withColumn("_one", F.lit(1))
    ranked = running_totals(withu, group_cols, "_u", ["_one"], descending=False, tiebreak=[key])
    return ranked.withColumn("_rank", (F.col("cum__one") - F.lit(1)).cast("long")).drop(
        "_one", "cum__one", "_bucket"
    )
