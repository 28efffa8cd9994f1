"""Model features: contact roll-ups, usage roll-ups and the wide model input.

All roll-ups aggregate before they join, so a join sees one row per customer or
account.  A pooled fleet account or a large business customer therefore costs
map-side partial aggregation rather than a skewed join; the remaining
contract-to-customer join is left to adaptive execution, which broadcasts the
feature side when its runtime size is below the threshold and splits skewed
partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensia.functions.buckets import flag, left_closed_bands
from propensia.functions.text import BRANDS, TOPICS, normalize_topic, topic_columns

CONTRACT_FEATURES = [
    "age",
    "contract_lifetime_days",
    "remaining_binding_days",
    "has_special_offer",
    "is_loyalty_member",
    "available_gb",
    "gross_mrc",
]

CONTACT_TOTALS = ["total_interactions", "avg_interactions_per_type", "max_interactions_type", "days_since_last_contact"]
CONTACT_SUMMARY = ["has_any_interaction", "interaction_diversity", "recent_contact"]
ENGINEERED = [
    "usage_to_available_ratio",
    "is_out_of_binding",
    "binding_ending_soon",
    "is_high_value",
    "is_low_usage",
    "age_young",
    "age_middle",
    "age_senior",
    "contract_new",
    "contract_established",
    "contract_long_term",
    "has_recent_interaction",
]

# Brand indicators in code-point order of the brand names, the first dropped.
INDICATOR_BRANDS = sorted(BRANDS)[1:]


def contact_columns(topics: tuple[str, ...] = TOPICS) -> list[str]:
    return CONTACT_TOTALS + list(topic_columns(topics).values()) + CONTACT_SUMMARY


def feature_columns(topics: tuple[str, ...] = TOPICS) -> list[str]:
    """The ordered feature list of the model input."""
    return (
        CONTRACT_FEATURES
        + ["used_gb_avg"]
        + contact_columns(topics)
        + ENGINEERED
        + [f"brand_{b}" for b in INDICATOR_BRANDS]
    )


def clean_contacts(interactions: DataFrame) -> DataFrame:
    """Contact rows once each, with a normalised topic; rows without a topic dropped."""
    return (
        interactions.dropDuplicates(["customer_id", "type_subtype"])
        .withColumn("topic", normalize_topic("type_subtype"))
        .where(F.col("topic").isNotNull())
    )


def interaction_features(interactions: DataFrame, topics: tuple[str, ...] = TOPICS, recent_days: int = 30) -> DataFrame:
    """One row per customer with contacts: totals, per-topic counts, summary flags."""
    contacts = clean_contacts(interactions)
    names = topic_columns(topics)
    per_topic = [
        F.sum(F.when(F.col("topic") == F.lit(t), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(c)
        for t, c in names.items()
    ]
    agg = contacts.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("total_interactions"),
        F.avg("n").alias("avg_interactions_per_type"),
        F.max("n").alias("max_interactions_type"),
        F.min("days_since_last").alias("days_since_last_contact"),
        *per_topic,
        F.count_distinct(F.when(F.col("n") > 0, F.col("topic"))).cast("int").alias("interaction_diversity"),
    )
    return agg.select(
        "customer_id",
        *CONTACT_TOTALS,
        *names.values(),
        F.lit(1).alias("has_any_interaction"),
        "interaction_diversity",
        flag(F.col("days_since_last_contact") < F.lit(recent_days)).alias("recent_contact"),
    )


# Volumes are summed as decimals: the sum is then exact and the same whatever
# the order in which partitions are merged, so reruns give identical results.
VOLUME = "decimal(38,10)"


def exact_sum(col: str) -> Column:
    return F.sum(F.col(col).cast(VOLUME))


def account_months(usage: DataFrame) -> DataFrame:
    """Per account and billing month: summed non-null volume (exact) and any roaming."""
    return usage.groupBy("account_id", "billing_month").agg(
        exact_sum("used_gb").alias("used_gb"),
        F.max(F.col("has_used_roaming")).alias("has_used_roaming"),
        F.max((F.col("has_used_roaming") == 1).cast("int")).alias("any_roaming"),
        F.count(F.lit(1)).alias("n_records"),
    )


def usage_features(usage: DataFrame) -> DataFrame:
    """Per account: mean monthly volume, months billed and roaming months.

    ``usage`` holds one row per billing record (re-deliveries removed).  The
    two aggregates run back to back on the same account clustering, so the
    second needs no shuffle of its own.
    """
    months = account_months(usage)
    return months.groupBy("account_id").agg(
        F.avg("used_gb").cast("double").alias("used_gb_avg"),
        F.count(F.lit(1)).cast("int").alias("months_billed"),
        F.count_if(F.col("any_roaming") == 1).cast("int").alias("roaming_months"),
    )


def monthly_usage(usage: DataFrame) -> DataFrame:
    """Per billing month: accounts with usage, mean and total monthly volume."""
    months = account_months(usage).where(F.col("used_gb").isNotNull())
    return months.groupBy("billing_month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("used_gb").cast("double").alias("mean_used_gb"),
        F.sum("used_gb").cast("double").alias("sum_used_gb"),
    )


def percentile_of(df: DataFrame, column: str, q: float, approx: bool = False, accuracy: int = 10000) -> Column:
    """A scalar subquery holding the q-th percentile of a column's non-null values.

    The exact form interpolates linearly between the closest ranks; the
    approximate form returns a value of the column within the accuracy's rank
    error and needs only bounded memory.
    """
    x = F.col(column).cast("double")
    agg = F.percentile_approx(x, q, accuracy) if approx else F.percentile(x, q)
    return df.where(F.col(column).isNotNull()).select(agg.cast("double")).scalar()


def quantile_flags(
    contracts: DataFrame, usage_feats: DataFrame, high_q: float = 0.75, low_q: float = 0.25, approx: bool = False
) -> DataFrame:
    """High-charge and low-usage flags against percentiles of the whole table."""
    joined = contracts.select("account_id", "gross_mrc").join(
        usage_feats.select("account_id", "used_gb_avg"), "account_id", "left"
    )
    p_high = percentile_of(joined, "gross_mrc", high_q, approx)
    p_low = percentile_of(joined, "used_gb_avg", low_q, approx)
    return joined.select(
        "account_id",
        flag(F.col("gross_mrc") > p_high).alias("is_high_value"),
        flag(F.col("used_gb_avg") < p_low).alias("is_low_usage"),
        p_high.alias("p75_gross_mrc"),
        p_low.alias("p25_used_gb_avg"),
    )


#: Contract features, beside age and the allowance, that take their median when later rows lack them.
FILLED_LATER = ("contract_lifetime_days", "remaining_binding_days", "has_special_offer", "is_loyalty_member", "gross_mrc")


def feature_state(contracts: DataFrame, usage: DataFrame) -> DataFrame:
    """What the model input learns from its rows: the percentiles behind two flags, and medians.  One row.

    An account's usage counts only if the account has a contract.
    """
    rows = contracts.join(usage_features(usage).select("account_id", "used_gb_avg"), "account_id", "left")

    def percentile(column: str, q: float) -> Column:
        return F.percentile(F.col(column).cast("double"), q)

    return rows.agg(
        percentile("gross_mrc", 0.75).alias("high_gross_mrc"),
        percentile("used_gb_avg", 0.25).alias("low_used_gb_avg"),
        *(percentile(c, 0.5).alias(f"median_{c}") for c in ("age", "used_gb_avg", *FILLED_LATER)),
    )


def fill_medians(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Model-input rows whose missing contract features take the medians of ``state``, truncated for whole numbers."""
    return rows.withColumns(
        {c: F.coalesce(F.col(c), state.select(f"median_{c}").scalar().cast(rows.schema[c].dataType)) for c in FILLED_LATER}
    )


def model_input(
    contracts: DataFrame,
    usage: DataFrame,
    interactions: DataFrame,
    topics: tuple[str, ...] = TOPICS,
    strict_recency: bool = False,
    state: DataFrame | None = None,
) -> DataFrame:
    """The wide per-contract feature table.

    ``contracts`` has one row per account; ``usage`` one row per billing
    record; ``interactions`` is the raw contact feed.  Flags are derived
    before imputation; afterwards null age and mean usage take their medians
    and a null allowance becomes 0, so no feature is null.  With
    ``strict_recency`` a customer without contacts is not counted as recent.
    Percentiles and medians are those of ``state`` (see ``feature_state``), by default
    those of the given rows.
    """
    if state is None:
        state = feature_state(contracts, usage)
    contacts = interaction_features(interactions, topics)
    contact_cols = contact_columns(topics)
    base = contracts.join(usage_features(usage).select("account_id", "used_gb_avg"), "account_id", "left").join(
        contacts, "customer_id", "left"
    )
    filled = base.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(contacts.schema[c].dataType) for c in contact_cols})

    p75, p25 = state.select("high_gross_mrc").scalar(), state.select("low_used_gb_avg").scalar()
    allowance = F.col("available_gb")
    ratio = F.when(
        allowance.isNull() | (allowance == 0) | F.col("used_gb_avg").isNull(), F.lit(0.0)
    ).otherwise(F.col("used_gb_avg") / (allowance + F.lit(1)))
    recent = F.col("days_since_last_contact") < F.lit(30)
    if strict_recency:
        recent = recent & (F.col("has_any_interaction") == 1)
    brand_key = F.lower(F.trim(F.col("smartphone_brand")))
    engineered = {
        "usage_to_available_ratio": ratio,
        "is_out_of_binding": flag(F.col("remaining_binding_days") < 0),
        "binding_ending_soon": flag((F.col("remaining_binding_days") >= 0) & (F.col("remaining_binding_days") < 90)),
        "is_high_value": flag(F.col("gross_mrc") > p75),
        "is_low_usage": flag(F.col("used_gb_avg") < p25),
        **left_closed_bands("age", (35, 55), ("age_young", "age_middle", "age_senior")),
        **left_closed_bands(
            "contract_lifetime_days", (365, 1095), ("contract_new", "contract_established", "contract_long_term")
        ),
        "has_recent_interaction": flag(recent),
    }
    brands = {f"brand_{b}": flag(brand_key == F.lit(b.lower())) for b in INDICATOR_BRANDS}
    flagged = filled.withColumns(engineered).withColumns(brands)

    age_median, usage_median = state.select("median_age").scalar(), state.select("median_used_gb_avg").scalar()
    imputed = flagged.withColumns(
        {
            "age": F.coalesce(F.col("age").cast("double"), age_median).cast("int"),
            "used_gb_avg": F.coalesce(F.col("used_gb_avg"), usage_median),
            "available_gb": F.coalesce(F.col("available_gb"), F.lit(0)),
        }
    )
    return imputed.select(
        "account_id", "customer_id", "has_done_upselling", "smartphone_brand", *feature_columns(topics)
    )


def feature_stats(model_rows: DataFrame, features: list[str], label: str = "has_done_upselling") -> DataFrame:
    """Mean, sample deviation, missing count and label correlation per feature."""
    from propensia.operators.profile import pearson

    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.count_if(x.isNull()).alias(f"n{i}"),
            pearson(x, F.col(label)).alias(f"r{i}"),
        ]
    wide = model_rows.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.col(f"n{i}").alias("missing"),
            F.col(f"r{i}").alias("corr_with_label"),
        )
        for i, c in enumerate(features)
    ]
    return wide.select(F.inline(F.array(*entries)))


def top_correlated(stats: DataFrame, k: int = 15) -> DataFrame:
    """The k features with the largest absolute label correlation.

    ``stats`` has one row per feature, so the global order is over a table
    bounded by the feature count.
    """
    from pyspark.sql.window import Window

    ranked = stats.where(F.col("corr_with_label").isNotNull()).withColumn("abs_corr", F.abs("corr_with_label"))
    w = Window.orderBy(F.col("abs_corr").desc(), F.col("feature").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("rank", "feature", "corr_with_label", "abs_corr")
    )
