"""Seeded table generators: planted labels, monthly usage panels, contact topics.

Every draw is a keyed hash of (seed, purpose, row key), so generated tables are
identical however the input is partitioned and whichever tasks are retried,
and every row is generated in parallel from its own key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensia.functions.hashing import uniform, uniform_int, weighted_choice
from propensia.functions.text import TOPICS
from propensia.operators.ordered import keyed_rank

# Label rules: (condition on a contract, weight added when it holds).
LABEL_RULES = (
    ("age < 45", 0.20),
    ("contract_lifetime_days between 300 and 1460", 0.15),
    ("remaining_binding_days < 60", 0.10),
    ("is_loyalty_member = 1", 0.10),
    ("available_gb <= 20", 0.20),
    ("gross_mrc < 35", 0.10),
)

# Monthly volume bands (lower, upper) in GB, drawn with equal probability.
USAGE_BANDS = ((0.0, 1.0), (1.0, 5.0), (5.0, 15.0), (15.0, 70.0))

# Number of distinct topics per contacted customer: values and probabilities.
TOPIC_COUNTS = ((1, 2, 3), (0.6, 0.3, 0.1))

# Contacts per topic: values 1 to 10 and their probabilities.
CONTACT_COUNTS = (tuple(range(1, 11)), (0.5, 0.3, 0.1, 0.05, 0.02, 0.01, 0.005, 0.005, 0.005, 0.005))


def rule_weight(rules=LABEL_RULES) -> F.Column:
    """Sum of rule weights, as an exact decimal, clipped to [0, 1]; null conditions add nothing."""
    total = F.lit(0).cast("decimal(10,4)")
    for cond, w in rules:
        total = total + F.when(F.coalesce(F.expr(cond), F.lit(False)), F.lit(w).cast("decimal(10,4)")).otherwise(
            F.lit(0).cast("decimal(10,4)")
        )
    return F.least(F.greatest(total, F.lit(0).cast("decimal(10,4)")), F.lit(1).cast("decimal(10,4)")).cast("double")


def plant_label(contracts: DataFrame, rate: float = 0.07, seed: int = 42, key: str = "account_id") -> DataFrame:
    """Add ``weight`` and a Bernoulli ``label`` with p = clip(weight * rate / mean weight, 0, 1)."""
    weighted = contracts.select(key, rule_weight().alias("weight"))
    mean_weight = weighted.select(F.avg("weight")).scalar()
    p = F.least(F.greatest(F.try_divide(F.col("weight") * F.lit(rate), mean_weight), F.lit(0.0)), F.lit(1.0))
    return weighted.select(
        key, "weight", F.coalesce((uniform(seed, "label", F.col(key)) < p), F.lit(False)).cast("int").alias("label")
    )


def generate_usage_panel(
    accounts: DataFrame,
    start: dt.date = dt.date(2024, 4, 1),
    end: dt.date = dt.date(2024, 7, 1),
    seed: int = 42,
    key: str = "account_id",
) -> DataFrame:
    """One row per account and month start from ``start`` to ``end`` (both included)."""
    months = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("billing_month")
    panel = accounts.select(key).distinct().select(key, months)
    month_key = F.date_format("billing_month", "yyyy-MM-dd")
    band = F.floor(uniform(seed, "band", F.col(key), month_key) * F.lit(len(USAGE_BANDS))).cast("int")
    lo = F.element_at(F.array(*[F.lit(b[0]) for b in USAGE_BANDS]), band + 1)
    hi = F.element_at(F.array(*[F.lit(b[1]) for b in USAGE_BANDS]), band + 1)
    volume = lo + uniform(seed, "volume", F.col(key), month_key) * (hi - lo)
    return panel.select(
        key,
        "billing_month",
        (uniform(seed, "roaming", F.col(key), month_key) < F.lit(0.3)).cast("int").alias("has_used_roaming"),
        F.bround(volume, 1).alias("used_gb"),
    )


def generate_interactions(
    contracts: DataFrame, seed: int = 42, topics: tuple[str, ...] = TOPICS, key: str = "customer_id"
) -> DataFrame:
    """Contact topics for exactly half (rounded down) of the distinct customers."""
    customers = contracts.select(key).where(F.col(key).isNotNull()).distinct()
    total = customers.select(F.count(F.lit(1))).scalar()
    ranked = keyed_rank(customers.withColumn("_all", F.lit(1)), ["_all"], uniform(seed, "pick", F.col(key)), key)
    chosen = ranked.where(F.col("_rank") < F.floor(total / F.lit(2))).select(key)
    n_topics = weighted_choice(uniform(seed, "ntopics", F.col(key)), list(TOPIC_COUNTS[0]), list(TOPIC_COUNTS[1]))
    shuffled = F.array_sort(
        F.array(*[F.struct(uniform(seed, "topic", F.col(key), F.lit(t)).alias("u"), F.lit(t).alias("t")) for t in topics])
    )
    picked = chosen.select(key, F.explode(F.slice(shuffled, 1, n_topics)).alias("_p")).select(key, F.col("_p.t").alias("type_subtype"))
    n = weighted_choice(uniform(seed, "n", F.col(key), F.col("type_subtype")), list(CONTACT_COUNTS[0]), list(CONTACT_COUNTS[1]))
    return picked.select(
        key,
        "type_subtype",
        n.cast("int").alias("n"),
        uniform_int(seed, "days", 0, 180, F.col(key), F.col("type_subtype")).alias("days_since_last"),
    )
