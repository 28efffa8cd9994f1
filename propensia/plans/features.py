"""Feature jobs: contact and usage roll-ups, the model input and its statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import features as FE
from propensia.operators import profile as P
from propensia.plans import store
from propensia.sources import tables


class NullFeatureError(ValueError):
    """The model input holds a null feature value."""


def interaction_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.interaction_features(tables.interactions(spark, root))


def usage_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.usage_features(tables.account_usage(spark, root))


def monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    return FE.monthly_usage(tables.account_usage(spark, root))


def model_input_rows(spark: SparkSession, root: str) -> DataFrame:
    """The model input as a lazy plan over the raw feeds."""
    return FE.model_input(
        tables.contracts(spark, root), tables.account_usage(spark, root), tables.interactions(spark, root)
    )


def write_model_input(spark: SparkSession, root: str) -> DataFrame:
    """Write the model input, its ordered feature list and what it learnt from its rows; fail on a null feature."""
    path = store.location(spark, root, "model_input")
    contracts, usage = tables.contracts(spark, root), tables.account_usage(spark, root)
    state = store.write_table(FE.feature_state(contracts, usage), path + "_state")
    stored = store.write_table(FE.model_input(contracts, usage, tables.interactions(spark, root), state=state), path)
    features = FE.feature_columns()
    nulls = stored.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first().asDict()
    bad = {c: n for c, n in nulls.items() if n}
    if bad:
        raise NullFeatureError(f"null features in model input: {bad}")
    feature_list = spark.createDataFrame([(i + 1, c) for i, c in enumerate(features)], "position int, feature string")
    store.write_table(feature_list.coalesce(1), path + "_features")
    return stored


def stored_model_input(spark: SparkSession, root: str) -> DataFrame:
    """The written model input, built first when it is not stored yet."""
    path = store.location(spark, root, "model_input")
    try:
        return store.read_table(spark, path)
    except FileNotFoundError:
        return write_model_input(spark, root)


def model_input(spark: SparkSession, root: str) -> DataFrame:
    return write_model_input(spark, root)


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    return FE.feature_stats(model_input_rows(spark, root), FE.feature_columns())


def top_correlated_features(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return FE.top_correlated(FE.feature_stats(model_input_rows(spark, root), FE.feature_columns()), k)


def quantile_flags(spark: SparkSession, root: str) -> DataFrame:
    return FE.quantile_flags(tables.contracts(spark, root), usage_features(spark, root))


def approx_quantile_flags(spark: SparkSession, root: str) -> DataFrame:
    return FE.quantile_flags(tables.contracts(spark, root), usage_features(spark, root), approx=True)


def contacts_per_customer_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    totals = FE.interaction_features(tables.interactions(spark, root)).select("total_interactions")
    return P.histogram(totals, "total_interactions", bins, count_name="customers")


def approx_distinct_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct keys: bounded memory whatever the feed size."""
    specs = [("contracts", ["account_id", "customer_id"]), ("account_usage", ["account_id"]), ("interactions", ["customer_id"])]
    parts = []
    for t, cols in specs:
        wide = tables.load_table(spark, root, t).agg(
            *[F.approx_count_distinct(F.col(c), rsd).alias(f"d{i}") for i, c in enumerate(cols)]
        )
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("approx_distinct")) for i, c in enumerate(cols)]
        parts.append(wide.select(F.lit(t).alias("tbl"), F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_usage_quantiles(spark: SparkSession, root: str, qs=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per billing month, approximate quantiles of record volume (bounded sketch per month)."""
    usage = tables.account_usage(spark, root).where(F.col("used_gb").isNotNull())
    per_month = usage.groupBy("billing_month").agg(F.percentile_approx("used_gb", list(qs), accuracy).alias("_v"))
    entries = [F.struct(F.lit(float(q)).alias("q"), F.col("_v")[i].alias("value")) for i, q in enumerate(qs)]
    return per_month.select("billing_month", F.inline(F.array(*entries)))


INTERACTION_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM interactions),
c AS (SELECT customer_id, nullif(lower(trim(type_subtype)), '') AS topic, n, days_since_last FROM d),
v AS (SELECT * FROM c WHERE topic IS NOT NULL),
a AS (
  SELECT customer_id,
         CAST(sum(n) AS BIGINT) AS total_interactions,
         avg(n) AS avg_interactions_per_type,
         max(n) AS max_interactions_type,
         min(days_since_last) AS days_since_last_contact,
         CAST(sum(CASE WHEN topic = 'products&services-tariff-details' THEN n ELSE 0 END) AS BIGINT)
           AS interactions_products_services_tariff_details,
         CAST(sum(CASE WHEN topic = 'products&services-tariff-change' THEN n ELSE 0 END) AS BIGINT)
           AS interactions_products_services_tariff_change,
         CAST(sum(CASE WHEN topic = 'billing-inquiries' THEN n ELSE 0 END) AS BIGINT) AS interactions_billing_inquiries,
         CAST(sum(CASE WHEN topic = 'contract-extension' THEN n ELSE 0 END) AS BIGINT) AS interactions_contract_extension,
         CAST(count(DISTINCT CASE WHEN n > 0 THEN topic END) AS INTEGER) AS interaction_diversity
  FROM v GROUP BY customer_id
)
SELECT customer_id, total_interactions, avg_interactions_per_type, max_interactions_type, days_since_last_contact,
       interactions_products_services_tariff_details, interactions_products_services_tariff_change,
       interactions_billing_inquiries, interactions_contract_extension,
       1 AS has_any_interaction, interaction_diversity,
       CASE WHEN days_since_last_contact < 30 THEN 1 ELSE 0 END AS recent_contact
FROM a
"""

USAGE_FEATURES_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_usage),
m AS (SELECT account_id, billing_month, sum(CAST(used_gb AS DECIMAL(38,10))) AS used_gb,
             max(CASE WHEN has_used_roaming = 1 THEN 1 ELSE 0 END) AS r
      FROM u GROUP BY account_id, billing_month)
SELECT account_id, round(avg(used_gb), 12) AS used_gb_avg, CAST(count(*) AS INTEGER) AS months_billed,
       CAST(count(*) FILTER (WHERE r = 1) AS INTEGER) AS roaming_months
FROM m GROUP BY account_id
"""

MONTHLY_USAGE_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_usage),
m AS (SELECT account_id, billing_month, sum(CAST(used_gb AS DECIMAL(38,10))) AS used_gb FROM u GROUP BY account_id, billing_month)
SELECT billing_month, count(*) AS accounts, avg(used_gb) AS mean_used_gb, CAST(sum(used_gb) AS DOUBLE) AS sum_used_gb
FROM m WHERE used_gb IS NOT NULL GROUP BY billing_month
"""

QUANTILE_FLAGS_SQL = """
WITH c AS (SELECT DISTINCT * FROM contracts),
u AS (SELECT DISTINCT * FROM account_usage),
m AS (SELECT account_id, billing_month, sum(CAST(used_gb AS DECIMAL(38,10))) AS used_gb FROM u GROUP BY account_id, billing_month),
f AS (SELECT account_id, round(avg(used_gb), 12) AS used_gb_avg FROM m GROUP BY account_id),
j AS (SELECT c.account_id, c.gross_mrc, f.used_gb_avg FROM c LEFT JOIN f USING (account_id)),
q AS (SELECT quantile_cont(gross_mrc, 0.75) AS p75, quantile_cont(used_gb_avg, 0.25) AS p25 FROM j)
SELECT account_id,
       CASE WHEN gross_mrc > p75 THEN 1 ELSE 0 END AS is_high_value,
       CASE WHEN used_gb_avg < p25 THEN 1 ELSE 0 END AS is_low_usage,
       p75 AS p75_gross_mrc, p25 AS p25_used_gb_avg
FROM j, q
"""

MODEL_INPUT_CTE = """
WITH c AS (SELECT DISTINCT * FROM contracts),
u AS (SELECT DISTINCT * FROM account_usage),
m AS (SELECT account_id, billing_month, sum(CAST(used_gb AS DECIMAL(38,10))) AS used_gb FROM u GROUP BY account_id, billing_month),
uf AS (SELECT account_id, round(avg(used_gb), 12) AS used_gb_avg FROM m GROUP BY account_id),
ifeat AS (""" + INTERACTION_FEATURES_SQL.replace("WITH d AS", "WITH d0 AS").replace("FROM d)", "FROM d0)") + """),
j AS (
  SELECT c.account_id, c.customer_id, c.has_done_upselling, c.smartphone_brand,
         c.age, c.contract_lifetime_days, c.remaining_binding_days, c.has_special_offer, c.is_loyalty_member,
         c.available_gb, c.gross_mrc, uf.used_gb_avg,
         CAST(coalesce(i.total_interactions, 0) AS BIGINT) AS total_interactions,
         CAST(coalesce(i.avg_interactions_per_type, 0) AS DOUBLE) AS avg_interactions_per_type,
         CAST(coalesce(i.max_interactions_type, 0) AS INTEGER) AS max_interactions_type,
         CAST(coalesce(i.days_since_last_contact, 0) AS INTEGER) AS days_since_last_contact,
         CAST(coalesce(i.interactions_products_services_tariff_details, 0) AS BIGINT) AS interactions_products_services_tariff_details,
         CAST(coalesce(i.interactions_products_services_tariff_change, 0) AS BIGINT) AS interactions_products_services_tariff_change,
         CAST(coalesce(i.interactions_billing_inquiries, 0) AS BIGINT) AS interactions_billing_inquiries,
         CAST(coalesce(i.interactions_contract_extension, 0) AS BIGINT) AS interactions_contract_extension,
         CAST(coalesce(i.has_any_interaction, 0) AS INTEGER) AS has_any_interaction,
         CAST(coalesce(i.interaction_diversity, 0) AS INTEGER) AS interaction_diversity,
         CAST(coalesce(i.recent_contact, 0) AS INTEGER) AS recent_contact
  FROM c LEFT JOIN uf USING (account_id) LEFT JOIN ifeat i USING (customer_id)
),
q AS (SELECT quantile_cont(gross_mrc, 0.75) AS p75, quantile_cont(used_gb_avg, 0.25) AS p25,
             quantile_cont(age, 0.5) AS age_med, quantile_cont(used_gb_avg, 0.5) AS use_med FROM j),
mi AS (
  SELECT account_id, customer_id, has_done_upselling, smartphone_brand,
         CAST(trunc(coalesce(CAST(age AS DOUBLE), age_med)) AS INTEGER) AS age,
         contract_lifetime_days, remaining_binding_days, has_special_offer, is_loyalty_member,
         coalesce(available_gb, 0) AS available_gb, gross_mrc,
         coalesce(used_gb_avg, use_med) AS used_gb_avg,
         total_interactions, avg_interactions_per_type, max_interactions_type, days_since_last_contact,
         interactions_products_services_tariff_details, interactions_products_services_tariff_change,
         interactions_billing_inquiries, interactions_contract_extension,
         has_any_interaction, interaction_diversity, recent_contact,
         CASE WHEN available_gb IS NULL OR available_gb = 0 OR used_gb_avg IS NULL THEN 0.0
              ELSE used_gb_avg / (available_gb + 1) END AS usage_to_available_ratio,
         CASE WHEN remaining_binding_days < 0 THEN 1 ELSE 0 END AS is_out_of_binding,
         CASE WHEN remaining_binding_days >= 0 AND remaining_binding_days < 90 THEN 1 ELSE 0 END AS binding_ending_soon,
         CASE WHEN gross_mrc > p75 THEN 1 ELSE 0 END AS is_high_value,
         CASE WHEN used_gb_avg < p25 THEN 1 ELSE 0 END AS is_low_usage,
         CASE WHEN age < 35 THEN 1 ELSE 0 END AS age_young,
         CASE WHEN age >= 35 AND age < 55 THEN 1 ELSE 0 END AS age_middle,
         CASE WHEN age >= 55 THEN 1 ELSE 0 END AS age_senior,
         CASE WHEN contract_lifetime_days < 365 THEN 1 ELSE 0 END AS contract_new,
         CASE WHEN contract_lifetime_days >= 365 AND contract_lifetime_days < 1095 THEN 1 ELSE 0 END AS contract_established,
         CASE WHEN contract_lifetime_days >= 1095 THEN 1 ELSE 0 END AS contract_long_term,
         CASE WHEN days_since_last_contact < 30 THEN 1 ELSE 0 END AS has_recent_interaction,
         CASE WHEN lower(trim(smartphone_brand)) = 'oneplus' THEN 1 ELSE 0 END AS brand_OnePlus,
         CASE WHEN lower(trim(smartphone_brand)) = 'samsung' THEN 1 ELSE 0 END AS brand_Samsung,
         CASE WHEN lower(trim(smartphone_brand)) = 'xiaomi' THEN 1 ELSE 0 END AS brand_Xiaomi,
         CASE WHEN lower(trim(smartphone_brand)) = 'iphone' THEN 1 ELSE 0 END AS brand_iPhone
  FROM j, q
)
"""

MODEL_INPUT_SQL = MODEL_INPUT_CTE + """
SELECT * FROM mi
"""

CONTACTS_PER_CUSTOMER_HISTOGRAM_SQL = """
WITH f AS (""" + INTERACTION_FEATURES_SQL + """),
v AS (SELECT CAST(total_interactions AS DOUBLE) AS x FROM f),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin FROM v, st),
hc AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 30 AS lo,
       CASE WHEN g.bin = 30 THEN hi ELSE lo + g.bin * (hi - lo) / 30 END AS hi, coalesce(n, 0) AS customers
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) g CROSS JOIN st LEFT JOIN hc USING (bin)
"""


def _feature_stats_sql() -> str:
    rows = []
    for f in FE.feature_columns():
        x = f"CAST({f} AS DOUBLE)"
        rows.append(
            f"SELECT '{f}' AS feature, avg({x}) AS mean, stddev_samp({x}) AS std, count(*) FILTER (WHERE {f} IS NULL) AS missing, "
            f"CASE WHEN var_samp({x}) > 0 AND var_samp(has_done_upselling) > 0 THEN corr({x}, has_done_upselling) END AS corr_with_label "
            f"FROM mi"
        )
    return MODEL_INPUT_CTE + ", fs AS (\n" + "\nUNION ALL\n".join(rows) + "\n)\n"


FEATURE_STATS_SQL = _feature_stats_sql() + "SELECT * FROM fs"

TOP_CORRELATED_FEATURES_SQL = _feature_stats_sql() + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY abs(corr_with_label) DESC, feature) AS INTEGER) AS rank,
         feature, corr_with_label, abs(corr_with_label) AS abs_corr
  FROM fs WHERE corr_with_label IS NOT NULL
) WHERE rank <= 15
"""
