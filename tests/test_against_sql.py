"""Each report agrees with its plain-SQL statement run in DuckDB on the same tables.

Runs on a regular table folder and on the odd one, whose tables carry nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from propensia.plans import evaluation, features, ingest, modeling, reports, synthesis
from tests.conftest import data_dir, rows_equal

CASES = {
    "segment_upsell_rates": (reports.segment_upsell_rates, reports.SEGMENT_UPSELL_RATES_SQL),
    "contract_buckets": (reports.contract_buckets, reports.CONTRACT_BUCKETS_SQL),
    "class_balance": (reports.class_balance, reports.CLASS_BALANCE_SQL),
    "distinct_counts": (reports.distinct_counts, reports.DISTINCT_COUNTS_SQL),
    "distinct_values": (reports.distinct_values, reports.DISTINCT_VALUES_SQL),
    "key_coverage": (reports.key_coverage, reports.KEY_COVERAGE_SQL),
    "usage_histogram": (reports.usage_histogram, reports.USAGE_HISTOGRAM_SQL),
    "usage_box_stats": (reports.usage_box_stats, reports.USAGE_BOX_STATS_SQL),
    "target_correlations": (reports.target_correlations, reports.TARGET_CORRELATIONS_SQL),
    "drop_incomplete": (reports.drop_incomplete, reports.DROP_INCOMPLETE_SQL),
    "table_profile": (reports.table_profile, reports.TABLE_PROFILE_SQL),
    "describe_columns": (reports.describe_columns, reports.DESCRIBE_COLUMNS_SQL),
    "value_counts": (reports.value_counts, reports.VALUE_COUNTS_SQL),
    "duplicate_keys": (reports.duplicate_keys, reports.DUPLICATE_KEYS_SQL),
    "correlation_matrix": (reports.correlation_matrix, reports.CORRELATION_MATRIX_SQL),
    "feature_stats": (features.feature_stats, features.FEATURE_STATS_SQL),
    "top_correlated_features": (features.top_correlated_features, features.TOP_CORRELATED_FEATURES_SQL),
    "threshold_counts": (evaluation.threshold_counts, evaluation.THRESHOLD_COUNTS_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "precision_recall_f1": (evaluation.precision_recall_f1, evaluation.PRECISION_RECALL_F1_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "average_precision": (evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL),
    "roc_curve": (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    "pr_curve": (evaluation.pr_curve, evaluation.PR_CURVE_SQL),
    "classification_report": (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    "evaluate_models": (evaluation.evaluate_models, evaluation.EVALUATE_MODELS_SQL),
    "overfit_check": (evaluation.overfit_check, evaluation.OVERFIT_CHECK_SQL),
    "compare_models": (evaluation.compare_models, evaluation.COMPARE_MODELS_SQL),
    "leaderboard": (evaluation.leaderboard, evaluation.LEADERBOARD_SQL),
    "top_targets": (evaluation.top_targets, evaluation.TOP_TARGETS_SQL),
    "targeting_table": (evaluation.targeting_table, evaluation.TARGETING_TABLE_SQL),
    "threshold_sweep": (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    "score_histogram": (evaluation.score_histogram, evaluation.SCORE_HISTOGRAM_SQL),
    "interaction_features": (features.interaction_features, features.INTERACTION_FEATURES_SQL),
    "usage_features": (features.usage_features, features.USAGE_FEATURES_SQL),
    "monthly_usage": (features.monthly_usage, features.MONTHLY_USAGE_SQL),
    "quantile_flags": (features.quantile_flags, features.QUANTILE_FLAGS_SQL),
    "model_input": (features.model_input, features.MODEL_INPUT_SQL),
    "contacts_per_customer_histogram": (features.contacts_per_customer_histogram, features.CONTACTS_PER_CUSTOMER_HISTOGRAM_SQL),
    "ingest_contracts": (ingest.ingest_contracts, ingest.INGEST_CONTRACTS_SQL),
    "ingest_account_usage": (ingest.ingest_account_usage, ingest.INGEST_ACCOUNT_USAGE_SQL),
    "ingest_interactions": (ingest.ingest_interactions, ingest.INGEST_INTERACTIONS_SQL),
    "ingest_score_log": (ingest.ingest_score_log, ingest.INGEST_SCORE_LOG_SQL),
    "merge_contract_changes": (ingest.merge_contract_changes, ingest.MERGE_CONTRACT_CHANGES_SQL),
    "refresh_usage_window": (ingest.refresh_usage_window, ingest.INGEST_ACCOUNT_USAGE_SQL),
    "publish_latest_scores": (ingest.publish_latest_scores, ingest.PUBLISH_LATEST_SCORES_SQL),
    "plant_upsell_label": (synthesis.plant_upsell_label, synthesis.PLANT_UPSELL_LABEL_SQL),
    "stratified_split": (modeling.stratified_contract_split, modeling.STRATIFIED_SPLIT_SQL),
    "stratified_folds": (modeling.stratified_contract_folds, modeling.STRATIFIED_FOLDS_SQL),
    "class_weights": (modeling.class_weights, modeling.CLASS_WEIGHTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    ok, detail = rows_equal(job(spark, root), sql, root)
    assert ok, detail
