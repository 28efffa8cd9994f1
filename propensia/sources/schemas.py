"""Declared schemas of the raw feeds.

Readers compare a file's schema with these before any job runs, so a feed that
changed shape fails loudly instead of producing wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

CONTRACT_COLUMNS = [
    ("account_id", T.LongType()),
    ("customer_id", T.StringType()),
    ("age", T.IntegerType()),
    ("contract_lifetime_days", T.IntegerType()),
    ("remaining_binding_days", T.IntegerType()),
    ("has_special_offer", T.IntegerType()),
    ("is_loyalty_member", T.IntegerType()),
    ("available_gb", T.IntegerType()),
    ("gross_mrc", T.DoubleType()),
    ("smartphone_brand", T.StringType()),
    ("has_done_upselling", T.IntegerType()),
]

CONTRACTS = T.StructType([T.StructField(n, t, True) for n, t in CONTRACT_COLUMNS])

ACCOUNT_USAGE = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("account_id", T.LongType(), True),
        T.StructField("billing_month", T.DateType(), True),
        T.StructField("has_used_roaming", T.IntegerType(), True),
        T.StructField("used_gb", T.DoubleType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

INTERACTIONS = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("type_subtype", T.StringType(), True),
        T.StructField("n", T.IntegerType(), True),
        T.StructField("days_since_last", T.IntegerType(), True),
    ]
)

CONTRACT_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("account_id", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
    + [T.StructField(n, t, True) for n, t in CONTRACT_COLUMNS[1:]]
    + [T.StructField("change_note", T.StringType(), True)]
)

SCORE_LOG = T.StructType(
    [
        T.StructField("account_id", T.LongType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("model_version", T.IntegerType(), True),
        T.StructField("split", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("scored_at", T.TimestampType(), True),
    ]
)

DECLARED = {
    "contracts": CONTRACTS,
    "account_usage": ACCOUNT_USAGE,
    "interactions": INTERACTIONS,
    "contract_changes": CONTRACT_CHANGES,
    "score_log": SCORE_LOG,
}

# Columns whose repeated values mark exact copies of a row in each raw feed.
NATURAL_KEYS = {
    "contracts": ["account_id"],
    "account_usage": ["record_id"],
    "interactions": ["customer_id", "type_subtype"],
    "contract_changes": ["change_id"],
    "score_log": ["account_id", "model", "model_version"],
}
