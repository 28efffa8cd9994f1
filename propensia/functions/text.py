"""Text clean-up expressions for categorical feed columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device brands recognised in contract feeds, in their canonical spelling.
BRANDS = ("iPhone", "Samsung", "Huawei", "Xiaomi", "OnePlus")

# Contact topics delivered by the service-contact feed, in normalised form.
TOPICS = (
    "products&services-tariff-details",
    "products&services-tariff-change",
    "billing-inquiries",
    "contract-extension",
)


def trimmed(col: Column) -> Column:
    """``col`` without white space of any kind around it."""
    return F.btrim(col, F.lit(" \t\n\x0b\f\r"))


def normalize_topic(col: Column | str) -> Column:
    """Trim and lower-case a topic; empty becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(trimmed(c))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def topic_column(topic: str, prefix: str = "interactions_") -> str:
    """Column name for a topic: each run outside ``a-z0-9`` becomes one ``_``."""
    return prefix + re.sub(r"[^a-z0-9]+", "_", topic.lower())


def topic_columns(topics: tuple[str, ...] = TOPICS, prefix: str = "interactions_") -> dict[str, str]:
    names = {t: topic_column(t, prefix) for t in topics}
    if len(set(names.values())) != len(names):
        raise ValueError(f"topics collide after sanitising: {names}")
    return names


def canonical_brand(col: Column | str, brands: tuple[str, ...] = BRANDS) -> Column:
    """Known brands in canonical spelling; others trimmed; empty becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    text = trimmed(c)
    key = F.lower(text)
    expr = None
    for b in brands:
        cond = key == F.lit(b.lower())
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    return expr.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)


def segment_text(col: Column | str) -> Column:
    """Segment value of a brand: trimmed and lower-cased; a blank brand is a segment of its own."""
    return F.lower(trimmed(F.col(col) if isinstance(col, str) else col))
