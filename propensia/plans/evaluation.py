"""Model-evaluation reports over the logged propensity scores.

Each job reads ``score_log`` and ``contracts`` from a table folder, labels the
scores with the contract outcome (:func:`scored_rows`) and runs one metric
operator grouped by model, version and split.  The ``*_SQL`` constants state
the same results in plain SQL over the raw tables; the tests run them in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propensia.operators import metrics as M
from propensia.plans import store
from propensia.sources import tables


def scored(spark: SparkSession, root: str) -> DataFrame:
    return M.scored_rows(tables.score_log(spark, root), tables.load_table(spark, root, "contracts"))


def threshold_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.threshold_counts(scored(spark, root)).select(
        "model", "model_version", "split", "score", "pos", "neg", "tp", "fp"
    )


def confusion_matrix(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return M.confusion_matrix(scored(spark, root), threshold)


def precision_recall_f1(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return M.precision_recall_f1(scored(spark, root), threshold)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_auc(scored(spark, root))


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return M.average_precision(scored(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return M.roc_curve(scored(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return M.pr_curve(scored(spark, root))


def classification_report(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return M.classification_report(scored(spark, root), threshold)


def evaluate_models(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """One metrics row per model, version and split, also stored as a table."""
    return store.write_table(M.evaluate(scored(spark, root), threshold), store.location(spark, root, "model_metrics"))


def overfit_check(spark: SparkSession, root: str, limit: float = 0.05) -> DataFrame:
    return M.overfit_check(M.evaluate(scored(spark, root)), limit)


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Model versions ranked by test ROC-AUC and by train-test gap, also stored as a table."""
    return store.write_table(M.compare_models(M.evaluate(scored(spark, root))), store.location(spark, root, "model_comparison"))


def leaderboard(spark: SparkSession, root: str, baseline_model: str = "logit", baseline_version: int = 1) -> DataFrame:
    return M.leaderboard(M.evaluate(scored(spark, root)), baseline_model, baseline_version)


def top_targets(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return M.top_targets(scored(spark, root), k)


def targeting_table(spark: SparkSession, root: str, thresholds=(0.1, 0.2, 0.3, 0.5)) -> DataFrame:
    return M.targeting_table(scored(spark, root), thresholds)


def threshold_sweep(spark: SparkSession, root: str, thresholds=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7)) -> DataFrame:
    return M.threshold_sweep(scored(spark, root), thresholds)


def score_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return M.score_histogram(scored(spark, root), bins)


def binned_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return M.binned_roc_auc(scored(spark, root))


# Scored rows in SQL: de-duplicated log rows with a score, labelled by contract.
SCORED_ROWS_SQL = """
WITH c AS (
  SELECT account_id, any_value(has_done_upselling) AS label FROM contracts GROUP BY account_id
), s AS (
  SELECT DISTINCT account_id, model, model_version, split, score FROM score_log WHERE score IS NOT NULL
), scored AS (
  SELECT s.model, s.model_version, s.split, s.account_id, c.label, s.score FROM s JOIN c USING (account_id)
), cnt AS (
  SELECT model, model_version, split, score,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY model, model_version, split, score
), tc AS (
  SELECT *, CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp
  FROM cnt
  WINDOW w AS (PARTITION BY model, model_version, split ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
), cm AS (
  SELECT model, model_version, split,
         count(*) FILTER (WHERE label = 0 AND score <= 0.5) AS tn,
         count(*) FILTER (WHERE label = 0 AND score > 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND score <= 0.5) AS fn,
         count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp
  FROM scored GROUP BY model, model_version, split
), rk AS (
  SELECT model, model_version, split, sum(pos) AS P, sum(neg) AS N,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc,
         CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision
  FROM tc GROUP BY model, model_version, split
), prf AS (
  SELECT *,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
         coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
  FROM cm
), ev AS (
  SELECT prf.model, prf.model_version, prf.split, tn + fp + fn + tp AS rows, fn + tp AS positives,
         tn, fp, fn, tp, precision, recall,
         coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1,
         rk.roc_auc, rk.average_precision
  FROM prf LEFT JOIN rk USING (model, model_version, split)
)
"""

THRESHOLD_COUNTS_SQL = SCORED_ROWS_SQL + """
SELECT model, model_version, split, score, pos, neg, tp, fp FROM tc
"""

CONFUSION_MATRIX_SQL = SCORED_ROWS_SQL + """
SELECT model, model_version, split, tn, fp, fn, tp FROM cm
"""

PRECISION_RECALL_F1_SQL = SCORED_ROWS_SQL + """
SELECT model, model_version, split, precision, recall, f1 FROM ev
"""

ROC_AUC_SQL = SCORED_ROWS_SQL + """
SELECT model, model_version, split, roc_auc FROM rk
"""

AVERAGE_PRECISION_SQL = SCORED_ROWS_SQL + """
SELECT model, model_version, split, average_precision FROM rk
"""

EVALUATE_MODELS_SQL = SCORED_ROWS_SQL + """
SELECT * FROM ev
"""

ROC_CURVE_SQL = SCORED_ROWS_SQL + """
, pts AS (
  SELECT tc.*, rk.P, rk.N,
         lead(pos) OVER g AS next_pos, lead(neg) OVER g AS next_neg
  FROM tc JOIN rk USING (model, model_version, split)
  WHERE rk.P > 0 AND rk.N > 0
  WINDOW g AS (PARTITION BY model, model_version, split ORDER BY score DESC)
), kept AS (
  SELECT * FROM pts WHERE next_pos IS NULL OR NOT (next_pos = pos AND next_neg = neg)
)
SELECT model, model_version, split, 0 AS point, CAST('inf' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM rk WHERE P > 0 AND N > 0
UNION ALL
SELECT model, model_version, split,
       CAST(row_number() OVER (PARTITION BY model, model_version, split ORDER BY score DESC) AS INTEGER),
       score, fp / N, tp / P
FROM kept
"""

PR_CURVE_SQL = SCORED_ROWS_SQL + """
SELECT tc.model, tc.model_version, tc.split, score AS threshold, tp / (tp + fp) AS precision, tp / P AS recall,
       P / (P + N) AS base_rate
FROM tc JOIN rk USING (model, model_version, split) WHERE P > 0
UNION ALL
SELECT model, model_version, split, NULL, 1.0, 0.0, P / (P + N) FROM rk WHERE P > 0
"""

CLASSIFICATION_REPORT_SQL = SCORED_ROWS_SQL + """
, per AS (
  SELECT model, model_version, split, tn, fp, fn, tp,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
         coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
         tp + fn AS s1, tn + fp AS s0, tn + fp + fn + tp AS total
  FROM cm
), f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1,
            coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0,
            coalesce((tp + tn) / nullif(total, 0), 0.0) AS acc,
            coalesce(s0 / nullif(total, 0), 0.0) AS w0, coalesce(s1 / nullif(total, 0), 0.0) AS w1
  FROM per
)
SELECT model, model_version, split, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, model_version, split, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, model_version, split, 'accuracy', acc, acc, acc, total FROM f
UNION ALL SELECT model, model_version, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total FROM f
UNION ALL SELECT model, model_version, split, 'weighted avg', w0 * p0 + w1 * p1, w0 * r0 + w1 * r1, w0 * f0 + w1 * f1, total FROM f
"""

OVERFIT_CHECK_SQL = SCORED_ROWS_SQL + """
SELECT tr.model, tr.model_version, tr.roc_auc AS train_roc_auc, te.roc_auc AS test_roc_auc,
       tr.roc_auc - te.roc_auc AS auc_gap,
       tr.average_precision - te.average_precision AS ap_gap,
       tr.f1 - te.f1 AS f1_gap,
       CASE WHEN tr.roc_auc - te.roc_auc IS NULL THEN NULL
            WHEN tr.roc_auc - te.roc_auc > 0.05 THEN 'overfit' ELSE 'ok' END AS verdict
FROM ev tr JOIN ev te ON tr.model = te.model AND tr.model_version = te.model_version
WHERE tr.split = 'train' AND te.split = 'test'
"""

COMPARE_MODELS_SQL = SCORED_ROWS_SQL + """
, t AS (
  SELECT te.model, te.model_version, te.roc_auc AS test_roc_auc, tr.roc_auc - te.roc_auc AS gap
  FROM ev te LEFT JOIN ev tr ON tr.model = te.model AND tr.model_version = te.model_version AND tr.split = 'train'
  WHERE te.split = 'test' AND te.roc_auc IS NOT NULL
), r AS (
  SELECT *,
    CAST(row_number() OVER (ORDER BY test_roc_auc DESC, (model <> 'logit'), model_version, model) AS INTEGER) AS auc_rank,
    CAST(row_number() OVER (ORDER BY gap ASC NULLS LAST, (model <> 'gbt'), model_version, model) AS INTEGER) AS gap_rank
  FROM t
)
SELECT model, model_version, test_roc_auc, gap, auc_rank,
       test_roc_auc - lead(test_roc_auc) OVER (ORDER BY auc_rank) AS margin, gap_rank
FROM r
"""

LEADERBOARD_SQL = SCORED_ROWS_SQL + """
, t AS (
  SELECT te.model, te.model_version, te.roc_auc AS test_roc_auc, tr.roc_auc - te.roc_auc AS gap, te.f1 AS test_f1
  FROM ev te JOIN ev tr ON tr.model = te.model AND tr.model_version = te.model_version
  WHERE te.split = 'test' AND tr.split = 'train'
), m AS (
  SELECT *, max(test_roc_auc) OVER () AS ma, max(gap) OVER () AS mg, max(test_f1) OVER () AS mf,
         max(CASE WHEN model = 'logit' AND model_version = 1 THEN test_roc_auc END) OVER () AS base
  FROM t
), o AS (
  SELECT *, 0.5 * test_roc_auc / ma
          + CASE WHEN mg <= 0 THEN 0.3 ELSE 0.3 * (1 - gap / mg) END
          + CASE WHEN mf = 0 THEN 0.0 ELSE 0.2 * test_f1 / mf END AS overall
  FROM m
)
SELECT model, model_version, test_roc_auc, gap, test_f1, overall,
       100.0 * (test_roc_auc - base) / base AS auc_gain_pct,
       CAST(row_number() OVER (ORDER BY overall DESC NULLS LAST, model, model_version) AS INTEGER) AS rank
FROM o
"""

TOP_TARGETS_SQL = SCORED_ROWS_SQL + """
SELECT model, model_version, rank, account_id, score, has_done_upselling FROM (
  SELECT model, model_version,
         CAST(row_number() OVER (PARTITION BY model, model_version ORDER BY score DESC, account_id) AS INTEGER) AS rank,
         account_id, score, label AS has_done_upselling
  FROM scored WHERE split = 'test'
) WHERE rank <= 10
"""

TARGETING_TABLE_SQL = SCORED_ROWS_SQL + """
SELECT model, model_version, split, t AS threshold,
       count(*) AS targeted, count(*) FILTER (WHERE label = 1) AS conversions,
       count(*) FILTER (WHERE label = 1) / count(*) AS conversion_rate
FROM scored, (VALUES (0.1::DOUBLE), (0.2), (0.3), (0.5)) th(t)
WHERE score >= t
GROUP BY model, model_version, split, t
"""

THRESHOLD_SWEEP_SQL = SCORED_ROWS_SQL + """
, p AS (SELECT model, model_version, split, count(*) FILTER (WHERE label = 1) AS P FROM scored GROUP BY ALL)
, h AS (
  SELECT model, model_version, split, t AS threshold, count(*) AS targeted,
         count(*) FILTER (WHERE label = 1) AS hits
  FROM scored, (VALUES (0.1::DOUBLE), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7)) th(t)
  WHERE score >= t GROUP BY ALL
), q AS (
  SELECT h.*, hits / targeted AS precision, coalesce(hits / nullif(P, 0), 0.0) AS recall
  FROM h JOIN p USING (model, model_version, split)
)
SELECT model, model_version, split, threshold, targeted, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1
FROM q
"""

SCORE_HISTOGRAM_SQL = SCORED_ROWS_SQL + """
, st AS (
  SELECT model, model_version, split, label,
         CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo_,
         CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi_
  FROM scored GROUP BY ALL
), b AS (
  SELECT s.model, s.model_version, s.split, s.label,
         least(CAST(floor((score - lo_) / ((hi_ - lo_) / 50)) AS INTEGER) + 1, 50) AS bin
  FROM scored s JOIN st USING (model, model_version, split, label)
), hc AS (SELECT model, model_version, split, label, bin, count(*) AS n FROM b GROUP BY ALL)
SELECT st.model, st.model_version, st.split, st.label, g.bin,
       lo_ + (g.bin - 1) * (hi_ - lo_) / 50 AS lo,
       CASE WHEN g.bin = 50 THEN hi_ ELSE lo_ + g.bin * (hi_ - lo_) / 50 END AS hi,
       coalesce(hc.n, 0) AS count
FROM st CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)) g
LEFT JOIN hc ON hc.model = st.model AND hc.model_version = st.model_version AND hc.split = st.split
           AND hc.label = st.label AND hc.bin = g.bin
"""
