"""Bucket and band expressions.

Segments use right-closed bins ``(a, b]`` (MLlib's ``Bucketizer`` is
left-closed, so these are plain ``CASE`` chains); feature bands are
left-closed thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Buckets:
    """Right-closed bins over ``column`` named by ``labels``."""

    name: str
    column: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]


# Segment buckets used in upsell reporting: age in years, tenure and remaining
# binding in days, each with its labels in ascending order.
AGE_GROUP = Buckets("age_group", "age", (0, 30, 45, 60, 100), ("18-30", "31-45", "46-60", "60+"))
CONTRACT_GROUP = Buckets(
    "contract_group", "contract_lifetime_days", (0, 365, 730, 1095, 5000), ("0-1yr", "1-2yr", "2-3yr", "3yr+")
)
BINDING_STATUS = Buckets(
    "binding_status",
    "remaining_binding_days",
    (-1000, 0, 180, 365, 1000),
    ("Past binding", "0-6mo", "6-12mo", "12mo+"),
)
SEGMENT_BUCKETS = (AGE_GROUP, CONTRACT_GROUP, BINDING_STATUS)


def right_closed(col: Column | str, edges: tuple[float, ...], labels: tuple[str, ...]) -> Column:
    """Label of the bin ``(edges[i], edges[i+1]]`` holding ``col``; null outside."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bucket_column(b: Buckets) -> Column:
    return right_closed(b.column, b.edges, b.labels).alias(b.name)


def flag(cond: Column) -> Column:
    """0/1 integer of a predicate; a null predicate gives 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")


def left_closed_bands(col: str, cuts: tuple[float, float], names: tuple[str, str, str]) -> dict[str, Column]:
    """Three 0/1 bands: below ``cuts[0]``, between, and from ``cuts[1]`` up."""
    c = F.col(col)
    low, high = cuts
    return {
        names[0]: flag(c < F.lit(low)),
        names[1]: flag((c >= F.lit(low)) & (c < F.lit(high))),
        names[2]: flag(c >= F.lit(high)),
    }
