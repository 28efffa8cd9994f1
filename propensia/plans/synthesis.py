"""Generator jobs: plant a label on contracts, simulate usage and contacts from them.

These produce tables of the same shape as the raw feeds from the contracts
present, so pipelines can be exercised at any scale with known structure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensia.functions.hashing import uniform_sql
from propensia.operators import synth
from propensia.sources import tables


def plant_upsell_label(spark: SparkSession, root: str, rate: float = 0.07, seed: int = 42) -> DataFrame:
    return synth.plant_label(tables.contracts(spark, root), rate, seed)


def generate_usage_panel(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return synth.generate_usage_panel(tables.contracts(spark, root), seed=seed)


def generate_interactions(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return synth.generate_interactions(tables.contracts(spark, root), seed=seed)


PLANT_UPSELL_LABEL_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM contracts),
w AS (
  SELECT account_id, CAST(least(greatest(
      CAST(0 AS DECIMAL(10,4))
      + CASE WHEN coalesce(age < 45, false) THEN 0.20 ELSE 0 END
      + CASE WHEN coalesce(contract_lifetime_days BETWEEN 300 AND 1460, false) THEN 0.15 ELSE 0 END
      + CASE WHEN coalesce(remaining_binding_days < 60, false) THEN 0.10 ELSE 0 END
      + CASE WHEN coalesce(is_loyalty_member = 1, false) THEN 0.10 ELSE 0 END
      + CASE WHEN coalesce(available_gb <= 20, false) THEN 0.20 ELSE 0 END
      + CASE WHEN coalesce(gross_mrc < 35, false) THEN 0.10 ELSE 0 END, 0), 1) AS DOUBLE) AS weight
  FROM c
), m AS (SELECT avg(weight) AS mw FROM w)
SELECT account_id, weight,
       CASE WHEN {uniform_sql(42, "label", "account_id")} < least(greatest(weight * 0.07 / mw, 0.0), 1.0)
            THEN 1 ELSE 0 END AS label
FROM w, m
"""
