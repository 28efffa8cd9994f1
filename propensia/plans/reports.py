"""Exploration and segment reports over the raw feeds.

Every job reads the feeds from a table folder and returns a small report
DataFrame.  ``*_SQL`` constants state the same reports in SQL over the raw
tables for cross-checking in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators import profile as P
from propensia.operators import segments as S
from propensia.sources import tables
from propensia.sources.schemas import NATURAL_KEYS

FEEDS = ("contracts", "account_usage", "interactions", "contract_changes", "score_log")

# Numeric columns profiled per feed.
NUMERIC_COLUMNS = {
    "contracts": [
        "age",
        "contract_lifetime_days",
        "remaining_binding_days",
        "has_special_offer",
        "is_loyalty_member",
        "available_gb",
        "gross_mrc",
        "has_done_upselling",
    ],
    "account_usage": ["has_used_roaming", "used_gb"],
    "interactions": ["n", "days_since_last"],
}

# Categorical and flag columns whose values are counted per feed.
CATEGORICAL_COLUMNS = {
    "contracts": ["smartphone_brand", "has_special_offer", "is_loyalty_member", "available_gb", "has_done_upselling"],
    "account_usage": ["has_used_roaming", "billing_month"],
    "interactions": ["type_subtype"],
}

# Key columns whose distinct values are counted per feed.
DISTINCT_COLUMNS = {
    "contracts": ["account_id", "customer_id"],
    "account_usage": ["account_id", "billing_month"],
    "interactions": ["customer_id", "type_subtype"],
}

# Natural keys checked for repeats; usage is also checked per account and month.
DUPLICATE_KEYS = [
    ("contracts", NATURAL_KEYS["contracts"]),
    ("account_usage", NATURAL_KEYS["account_usage"]),
    ("account_usage", ["account_id", "billing_month"]),
    ("interactions", NATURAL_KEYS["interactions"]),
    ("contract_changes", NATURAL_KEYS["contract_changes"]),
    ("score_log", NATURAL_KEYS["score_log"]),
]

# Contract columns correlated with each other and with the label.
CONTRACT_NUMERIC = NUMERIC_COLUMNS["contracts"]
LABEL_CORRELATED = CONTRACT_NUMERIC[:-1]


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.load_table(spark, root, name)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def segment_upsell_rates(spark: SparkSession, root: str) -> DataFrame:
    return S.segment_rates(tables.contracts(spark, root))


def contract_buckets(spark: SparkSession, root: str) -> DataFrame:
    return S.contract_buckets(tables.contracts(spark, root))


def standout_segments(spark: SparkSession, root: str, lift: float = 1.2) -> DataFrame:
    contracts = tables.contracts(spark, root)
    overall = contracts.select(F.avg("has_done_upselling")).scalar()
    return S.standout_segments(S.segment_rates(contracts), overall, lift)


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.table_profile({name: _raw(spark, root, name) for name in FEEDS})


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return _union([P.describe(_raw(spark, root, t), t, cols) for t, cols in NUMERIC_COLUMNS.items()])


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return _union([P.value_counts(_raw(spark, root, t), t, cols) for t, cols in CATEGORICAL_COLUMNS.items()])


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return P.class_balance(tables.contracts(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return _union([P.distinct_counts(_raw(spark, root, t), t, cols) for t, cols in DISTINCT_COLUMNS.items()])


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_values(_raw(spark, root, "account_usage"), "account_usage", "billing_month").unionByName(
        P.distinct_values(_raw(spark, root, "interactions"), "interactions", "type_subtype")
    )


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return _union([P.duplicate_keys(_raw(spark, root, t), t, keys) for t, keys in DUPLICATE_KEYS])


def key_coverage(spark: SparkSession, root: str) -> DataFrame:
    contracts = _raw(spark, root, "contracts")
    return P.key_coverage(contracts, _raw(spark, root, "account_usage"), "account_id", "account_id", "accounts").unionByName(
        P.key_coverage(contracts, _raw(spark, root, "interactions"), "customer_id", "customer_id", "customers")
    )


def usage_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return P.histogram(tables.account_usage(spark, root), "used_gb", bins)


def usage_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.box_stats(tables.account_usage(spark, root), "used_gb")


def correlation_matrix(spark: SparkSession, root: str, missing: str = "pairwise") -> DataFrame:
    return P.correlation_matrix(tables.contracts(spark, root), CONTRACT_NUMERIC, missing)


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return P.target_correlations(tables.contracts(spark, root), LABEL_CORRELATED)


def drop_incomplete(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    contracts = tables.contracts(spark, root)
    return contracts.dropna(subset=columns or contracts.columns)


SEGMENT_UPSELL_RATES_SQL = """
WITH c AS (SELECT DISTINCT * FROM contracts),
long AS (
  SELECT 'age_group' AS dimension,
         CASE WHEN age > 0 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 45 THEN '31-45'
              WHEN age > 45 AND age <= 60 THEN '46-60' WHEN age > 60 AND age <= 100 THEN '60+' END AS segment,
         has_done_upselling AS y FROM c
  UNION ALL
  SELECT 'contract_group',
         CASE WHEN contract_lifetime_days > 0 AND contract_lifetime_days <= 365 THEN '0-1yr'
              WHEN contract_lifetime_days > 365 AND contract_lifetime_days <= 730 THEN '1-2yr'
              WHEN contract_lifetime_days > 730 AND contract_lifetime_days <= 1095 THEN '2-3yr'
              WHEN contract_lifetime_days > 1095 AND contract_lifetime_days <= 5000 THEN '3yr+' END,
         has_done_upselling FROM c
  UNION ALL
  SELECT 'binding_status',
         CASE WHEN remaining_binding_days > -1000 AND remaining_binding_days <= 0 THEN 'Past binding'
              WHEN remaining_binding_days > 0 AND remaining_binding_days <= 180 THEN '0-6mo'
              WHEN remaining_binding_days > 180 AND remaining_binding_days <= 365 THEN '6-12mo'
              WHEN remaining_binding_days > 365 AND remaining_binding_days <= 1000 THEN '12mo+' END,
         has_done_upselling FROM c
  UNION ALL SELECT 'smartphone_brand', lower(trim(smartphone_brand)), has_done_upselling FROM c
  UNION ALL SELECT 'available_gb', CAST(available_gb AS VARCHAR), has_done_upselling FROM c
  UNION ALL SELECT 'has_special_offer', CAST(has_special_offer AS VARCHAR), has_done_upselling FROM c
  UNION ALL SELECT 'is_loyalty_member', CAST(is_loyalty_member AS VARCHAR), has_done_upselling FROM c
), rates AS (
  SELECT dimension, segment, count(*) AS contracts, avg(y) AS upsell_rate
  FROM long WHERE segment IS NOT NULL GROUP BY dimension, segment
), spine(dimension, segment) AS (
  VALUES ('age_group', '18-30'), ('age_group', '31-45'), ('age_group', '46-60'), ('age_group', '60+'),
         ('contract_group', '0-1yr'), ('contract_group', '1-2yr'), ('contract_group', '2-3yr'), ('contract_group', '3yr+'),
         ('binding_status', 'Past binding'), ('binding_status', '0-6mo'), ('binding_status', '6-12mo'),
         ('binding_status', '12mo+')
)
SELECT coalesce(r.dimension, s.dimension) AS dimension, coalesce(r.segment, s.segment) AS segment,
       coalesce(r.contracts, 0) AS contracts, r.upsell_rate
FROM rates r FULL OUTER JOIN spine s ON r.dimension = s.dimension AND r.segment = s.segment
"""

CONTRACT_BUCKETS_SQL = """
SELECT DISTINCT account_id,
  CASE WHEN age > 0 AND age <= 30 THEN '18-30' WHEN age > 30 AND age <= 45 THEN '31-45'
       WHEN age > 45 AND age <= 60 THEN '46-60' WHEN age > 60 AND age <= 100 THEN '60+' END AS age_group,
  CASE WHEN contract_lifetime_days > 0 AND contract_lifetime_days <= 365 THEN '0-1yr'
       WHEN contract_lifetime_days > 365 AND contract_lifetime_days <= 730 THEN '1-2yr'
       WHEN contract_lifetime_days > 730 AND contract_lifetime_days <= 1095 THEN '2-3yr'
       WHEN contract_lifetime_days > 1095 AND contract_lifetime_days <= 5000 THEN '3yr+' END AS contract_group,
  CASE WHEN remaining_binding_days > -1000 AND remaining_binding_days <= 0 THEN 'Past binding'
       WHEN remaining_binding_days > 0 AND remaining_binding_days <= 180 THEN '0-6mo'
       WHEN remaining_binding_days > 180 AND remaining_binding_days <= 365 THEN '6-12mo'
       WHEN remaining_binding_days > 365 AND remaining_binding_days <= 1000 THEN '12mo+' END AS binding_status
FROM contracts
"""

CLASS_BALANCE_SQL = """
WITH c AS (SELECT DISTINCT * FROM contracts),
k AS (SELECT count(*) FILTER (WHERE has_done_upselling = 1) AS positives,
             count(*) FILTER (WHERE has_done_upselling = 0) AS negatives FROM c)
SELECT positives, negatives, positives / nullif(positives + negatives, 0) AS positive_rate,
       negatives / nullif(positives, 0) AS neg_pos_ratio FROM k
"""

DISTINCT_COUNTS_SQL = """
SELECT 'contracts' AS tbl, 'account_id' AS column_name, count(DISTINCT account_id) AS "distinct",
       count(*) FILTER (WHERE account_id IS NULL) AS nulls FROM contracts
UNION ALL SELECT 'contracts', 'customer_id', count(DISTINCT customer_id), count(*) FILTER (WHERE customer_id IS NULL) FROM contracts
UNION ALL SELECT 'account_usage', 'account_id', count(DISTINCT account_id), count(*) FILTER (WHERE account_id IS NULL) FROM account_usage
UNION ALL SELECT 'account_usage', 'billing_month', count(DISTINCT billing_month), count(*) FILTER (WHERE billing_month IS NULL) FROM account_usage
UNION ALL SELECT 'interactions', 'customer_id', count(DISTINCT customer_id), count(*) FILTER (WHERE customer_id IS NULL) FROM interactions
UNION ALL SELECT 'interactions', 'type_subtype', count(DISTINCT type_subtype), count(*) FILTER (WHERE type_subtype IS NULL) FROM interactions
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'account_usage' AS tbl, 'billing_month' AS column_name, strftime(billing_month, '%Y-%m-%d') AS value
FROM account_usage WHERE billing_month IS NOT NULL
UNION ALL
SELECT DISTINCT 'interactions', 'type_subtype', type_subtype FROM interactions WHERE type_subtype IS NOT NULL
"""

KEY_COVERAGE_SQL = """
WITH a AS (
  SELECT coalesce(l.k, r.k) AS k, l.k IS NOT NULL AS inl, r.k IS NOT NULL AS inr
  FROM (SELECT DISTINCT account_id AS k FROM contracts WHERE account_id IS NOT NULL) l
  FULL OUTER JOIN (SELECT DISTINCT account_id AS k FROM account_usage WHERE account_id IS NOT NULL) r ON l.k = r.k
), c AS (
  SELECT coalesce(l.k, r.k) AS k, l.k IS NOT NULL AS inl, r.k IS NOT NULL AS inr
  FROM (SELECT DISTINCT customer_id AS k FROM contracts WHERE customer_id IS NOT NULL) l
  FULL OUTER JOIN (SELECT DISTINCT customer_id AS k FROM interactions WHERE customer_id IS NOT NULL) r ON l.k = r.k
)
SELECT 'accounts' AS pair, count(*) FILTER (WHERE inl AND NOT inr) AS left_only,
       count(*) FILTER (WHERE inr AND NOT inl) AS right_only, count(*) FILTER (WHERE inl AND inr) AS both FROM a
UNION ALL
SELECT 'customers', count(*) FILTER (WHERE inl AND NOT inr), count(*) FILTER (WHERE inr AND NOT inl),
       count(*) FILTER (WHERE inl AND inr) FROM c
"""

USAGE_HISTOGRAM_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_usage),
v AS (SELECT CAST(used_gb AS DOUBLE) AS x FROM u WHERE used_gb IS NOT NULL),
st AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT least(CAST(floor((x - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) AS bin FROM v, st),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT g.bin, lo + (g.bin - 1) * (hi - lo) / 50 AS lo,
       CASE WHEN g.bin = 50 THEN hi ELSE lo + g.bin * (hi - lo) / 50 END AS hi, coalesce(n, 0) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)) g CROSS JOIN st LEFT JOIN c USING (bin)
"""

USAGE_BOX_STATS_SQL = """
WITH u AS (SELECT DISTINCT * FROM account_usage),
v AS (SELECT used_gb AS x FROM u WHERE used_gb IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT q1, median, q3, q3 - q1 AS iqr,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v, q GROUP BY q1, median, q3
"""

TARGET_CORRELATIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM contracts),
r AS (
  SELECT 'age' AS column_name, corr(age, has_done_upselling) AS corr, var_samp(age) AS v FROM c
  UNION ALL SELECT 'contract_lifetime_days', corr(contract_lifetime_days, has_done_upselling), var_samp(contract_lifetime_days) FROM c
  UNION ALL SELECT 'remaining_binding_days', corr(remaining_binding_days, has_done_upselling), var_samp(remaining_binding_days) FROM c
  UNION ALL SELECT 'has_special_offer', corr(has_special_offer, has_done_upselling), var_samp(has_special_offer) FROM c
  UNION ALL SELECT 'is_loyalty_member', corr(is_loyalty_member, has_done_upselling), var_samp(is_loyalty_member) FROM c
  UNION ALL SELECT 'available_gb', corr(available_gb, has_done_upselling), var_samp(available_gb) FROM c
  UNION ALL SELECT 'gross_mrc', corr(gross_mrc, has_done_upselling), var_samp(gross_mrc) FROM c
)
SELECT column_name, CASE WHEN v > 0 THEN corr END AS corr,
       CAST(row_number() OVER (ORDER BY CASE WHEN v > 0 THEN corr END DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM r
"""

DROP_INCOMPLETE_SQL = """
SELECT DISTINCT * FROM contracts
WHERE account_id IS NOT NULL AND customer_id IS NOT NULL AND age IS NOT NULL AND contract_lifetime_days IS NOT NULL
  AND remaining_binding_days IS NOT NULL AND has_special_offer IS NOT NULL AND is_loyalty_member IS NOT NULL
  AND available_gb IS NOT NULL AND gross_mrc IS NOT NULL AND smartphone_brand IS NOT NULL
  AND has_done_upselling IS NOT NULL
"""


def _long(df: DataFrame, section: str, tbl, item, metrics: list[str]) -> DataFrame:
    """Rows of one report as (section, tbl, item, metric, value) long form."""
    tbl_col = F.col(tbl) if tbl in df.columns else F.lit(tbl)
    item_col = F.lit(None).cast("string") if item is None else (F.col(item) if isinstance(item, str) else item)
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(
        F.lit(section).alias("section"), tbl_col.cast("string").alias("tbl"), item_col.cast("string").alias("item"), F.inline(entries)
    )


def exploration_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sizes, nulls, statistics, balance, distinct counts, duplicates, coverage and correlations in one table.

    Text results (a column's type, a distinct value) are carried in ``item``
    with a null ``value``; every number of every source report appears once.
    """
    profiled = {t: _raw(spark, root, t) for t in ("contracts", "account_usage", "interactions")}
    profile = P.table_profile(profiled)
    parts = [
        _long(profile, "table_profile", "tbl", "column_name", ["position", "row_count", "column_count", "null_count"]),
        profile.select(
            F.lit("table_profile").alias("section"),
            "tbl",
            F.concat_ws("=", "column_name", "data_type").alias("item"),
            F.lit("data_type").alias("metric"),
            F.lit(None).cast("double").alias("value"),
        ),
        _long(describe_columns(spark, root), "describe_columns", "tbl", "column_name",
              ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _long(class_balance(spark, root), "class_balance", "contracts", None,
              ["positives", "negatives", "positive_rate", "neg_pos_ratio"]),
        _long(distinct_counts(spark, root), "distinct_counts", "tbl", "column_name", ["distinct", "nulls"]),
        _long(duplicate_keys(spark, root), "duplicate_keys", "tbl", "key_columns", ["extra_key_rows", "extra_exact_rows"]),
        distinct_values(spark, root).select(
            F.lit("distinct_values").alias("section"), "tbl", F.col("value").alias("item"),
            F.lit("value").alias("metric"), F.lit(None).cast("double").alias("value"),
        ),
        _long(
            key_coverage(spark, root).withColumn(
                "tbl", F.when(F.col("pair") == "accounts", F.lit("contracts/account_usage")).otherwise(F.lit("contracts/interactions"))
            ),
            "key_coverage", "tbl", "pair", ["left_only", "right_only", "both"],
        ),
        _long(target_correlations(spark, root), "target_correlations", "contracts", "column_name", ["corr", "rank"]),
    ]
    return _union(parts)


def _describe_sql() -> str:
    parts = []
    for t, cols in NUMERIC_COLUMNS.items():
        for c in cols:
            x = f"CAST({c} AS DOUBLE)"
            parts.append(
                f"SELECT '{t}' AS tbl, '{c}' AS column_name, count({x}) AS count, avg({x}) AS mean, "
                f"stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS p25, "
                f"quantile_cont({x}, 0.5) AS p50, quantile_cont({x}, 0.75) AS p75, max({x}) AS max FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def _value_counts_sql() -> str:
    parts = []
    for t, cols in CATEGORICAL_COLUMNS.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS tbl, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count, "
                f"count(*) / sum(count(*)) OVER () AS share FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
            )
    return "\nUNION ALL\n".join(parts)


def _duplicate_keys_sql() -> str:
    parts = []
    for t, keys in DUPLICATE_KEYS:
        k = ", ".join(keys)
        parts.append(
            f"SELECT '{t}' AS tbl, '{','.join(keys)}' AS key_columns, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS extra_key_rows, "
            f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_exact_rows"
        )
    return "\nUNION ALL\n".join(parts)


def _correlation_sql(columns: list[str], source: str = "c") -> str:
    def guarded(a: str, b: str) -> str:
        va = f"var_samp(CASE WHEN {b} IS NOT NULL THEN CAST({a} AS DOUBLE) END)"
        vb = f"var_samp(CASE WHEN {a} IS NOT NULL THEN CAST({b} AS DOUBLE) END)"
        return f"CASE WHEN {va} > 0 AND {vb} > 0 THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END"

    parts = [
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, {guarded(a, b)} AS corr, "
        f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n_used FROM {source}"
        for a in columns
        for b in columns
    ]
    return "WITH c AS (SELECT DISTINCT * FROM contracts)\n" + "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql()
VALUE_COUNTS_SQL = _value_counts_sql()
DUPLICATE_KEYS_SQL = _duplicate_keys_sql()
CORRELATION_MATRIX_SQL = _correlation_sql(CONTRACT_NUMERIC)


def _table_profile_sql() -> str:
    from propensia.sources.schemas import DECLARED

    parts = []
    for t in FEEDS:
        fields = DECLARED[t].fields
        for i, f in enumerate(fields):
            parts.append(
                f"SELECT '{t}' AS tbl, '{f.name}' AS column_name, {i + 1} AS position, "
                f"'{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, {len(fields)} AS column_count, "
                f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


# Declared types are checked against the files when the tables are read.
TABLE_PROFILE_SQL = _table_profile_sql()
