"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Parts of a group.
PARTS = 1024


def running_start(rows: DataFrame, group: str, value: Column, order: list[str], into: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows before it in its group, as column ``into``.

    The order is fixed by a hash of the ``order`` columns, then by the columns.  A group is
    split by that hash, so no task holds a large group.  The order doesn't depend on the
    session's settings.  ``group`` is never null.
    """
    split = rows.withColumns({"_part": F.pmod(F.xxhash64(*order), F.lit(PARTS)), "_value": value.cast("long")})
    totals = split.groupBy(group, "_part").agg(F.sum("_value").alias("_total"))
    before = totals.select(group, "_part", F.expr(f"sum(_total) OVER (PARTITION BY `{group}` ORDER BY _part) - _total").alias("_before"))
    within = F.expr(f"sum(_value) OVER (PARTITION BY `{group}`, _part ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING) - _value")
    return split.join(before, [group, "_part"]).withColumn(into, F.col("_before") + within).drop("_part", "_value", "_before")
