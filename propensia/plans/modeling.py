"""Model jobs: split and scale, fit, cross-validate, tune, score and explain.

Models learn from the stored model input.  Which accounts are for training is
decided by the split recorded in the score log (an account's role when the
logged models were fitted), so new models are judged on the same test
accounts as the logged ones.  Fitted models and their scores are stored under
the job's output folder; a job that needs a model another job fits reuses the
stored one, which also makes a long run resumable.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensia.ml import models as ML
from propensia.ml import tuning as TU
from propensia.functions.hashing import uniform_sql
from propensia.ml.boosting import Forest
from propensia.ml.scaling import fit_scaling, scaled_name, scaling_transformer
from propensia.operators import features as FE
from propensia.operators import metrics as M
from propensia.operators.metrics import ranking_metrics
from propensia.operators.ordered import numbered
from propensia.operators import stratify as ST
from propensia.operators.stratify import class_weights as class_weight_table
from propensia.operators.stratify import stratified_split
from propensia.plans import features as feature_jobs
from propensia.plans import ingest
from propensia.plans import store
from propensia.session import stored
from propensia.sources import tables

LOG = logging.getLogger(__name__)
LABEL = "has_done_upselling"
KEY = "account_id"

_written: dict[tuple[str, str], DataFrame] = {}


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """The model input, written once per session and input folder."""
    known = spark.sparkContext.applicationId, store.location(spark, root, "model_input")
    if known not in _written:
        _written[known] = feature_jobs.write_model_input(spark, root)
    return _written[known]


def recorded_splits(score_log: DataFrame) -> DataFrame:
    """Each account's split in the score log; accounts with two splits are left out."""
    return (
        score_log.groupBy(KEY)
        .agg(F.count_distinct("split").alias("_n"), F.min("split").alias("split"))
        .where(F.col("_n") == 1)
        .select(KEY, "split")
    )


def split_rows(spark: SparkSession, root: str, split: str) -> DataFrame:
    """The model input of the accounts of a recorded split, joined and written once per session and input folder."""
    known = spark.sparkContext.applicationId, store.location(spark, root, "split_rows", split)
    if known not in _written:
        splits = recorded_splits(tables.score_log(spark, root)).where(F.col("split") == split)
        _written[known] = stored(model_rows(spark, root).join(splits.select(KEY), KEY, "inner"), f"{split}-rows")
    return _written[known]


def _features() -> list[str]:
    return FE.feature_columns()


# --- splits ------------------------------------------------------------------------------


def stratified_contract_split(spark: SparkSession, root: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact-size stratified train/test assignment of the contracts."""
    contracts = tables.contracts(spark, root).select(KEY, LABEL)
    return ST.stratified_split(contracts, KEY, LABEL, test_fraction, seed).select(KEY, LABEL, "split")


def stratified_contract_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded k-fold assignment of the contracts with an even class mix."""
    contracts = tables.contracts(spark, root).select(KEY, LABEL)
    return ST.stratified_folds(contracts, KEY, LABEL, k, seed).select(KEY, LABEL, "fold")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced and positive-ratio weights of the upsell classes."""
    return ST.class_weights(tables.contracts(spark, root), LABEL)


def _ranked_sql(salt: str) -> str:
    return f"""
WITH c AS (SELECT DISTINCT account_id, has_done_upselling FROM contracts),
r AS (
  SELECT account_id, has_done_upselling,
         row_number() OVER (PARTITION BY has_done_upselling ORDER BY {uniform_sql(42, salt, "account_id")}, account_id) - 1 AS rk
  FROM c
)"""


STRATIFIED_SPLIT_SQL = _ranked_sql("split") + """,
n AS (SELECT count(*) AS n, CAST(ceil(count(*) * 2 / 10.0) AS BIGINT) AS t FROM c),
k AS (SELECT has_done_upselling AS y, count(*) AS nc FROM c GROUP BY 1),
q0 AS (SELECT y, (t * nc) // n AS fl, (t * nc) % n AS rem, t FROM k, n),
q AS (
  SELECT y, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, y DESC) <= max(t) OVER () - sum(fl) OVER ()
                      THEN 1 ELSE 0 END AS quota
  FROM q0
)
SELECT account_id, has_done_upselling, CASE WHEN rk < quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q ON r.has_done_upselling = q.y
"""

STRATIFIED_FOLDS_SQL = _ranked_sql("fold") + """
SELECT account_id, has_done_upselling, CAST(rk % 5 + 1 AS INTEGER) AS fold FROM r
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT DISTINCT account_id, has_done_upselling FROM contracts),
k AS (SELECT count(*) AS n, count(*) FILTER (WHERE has_done_upselling = 0) AS n0,
             count(*) FILTER (WHERE has_done_upselling = 1) AS n1 FROM c)
SELECT 'balanced' AS mode, 0 AS label, n0 AS rows, CASE WHEN n0 > 0 THEN n / (2.0 * n0) END AS weight FROM k
UNION ALL SELECT 'balanced', 1, n1, CASE WHEN n1 > 0 THEN n / (2.0 * n1) END FROM k
UNION ALL SELECT 'pos_ratio', 0, n0, CASE WHEN n0 > 0 THEN 1.0 END FROM k
UNION ALL SELECT 'pos_ratio', 1, n1, CASE WHEN n1 > 0 THEN n0 / n1 END FROM k
"""


# --- split and scale -----------------------------------------------------------------


def split_and_scale(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Stratified 80/20 split of the model input, standardised on training rows."""
    features = _features()
    rows = model_rows(spark, root)
    split = stratified_split(rows.select(KEY, LABEL, *features), KEY, LABEL, 0.2, seed)
    split = store.write_table(split, store.location(spark, root, "split_raw"))
    params = fit_scaling(split.where(F.col("split") == "train"), features)
    scaler = scaling_transformer(params)
    scaler.write().overwrite().save(store.location(spark, root, "scaler"))
    scaled = scaler.transform(split).select(
        KEY, "split", LABEL, F.array(*[F.col(scaled_name(c)) for c in features]).alias("features")
    )
    return store.write_table(scaled, store.location(spark, root, "split_scaled"))


# --- logistic regression ---------------------------------------------------------------


def _model_path(spark: SparkSession, root: str, name: str) -> str:
    return store.location(spark, root, "models", name)


def save_forest(spark: SparkSession, path: str, forest: Forest) -> None:
    """Save a boosted model as a table of its nodes, with its features and settings."""
    nodes = spark.createDataFrame(forest.nodes).withColumns(
        {"features": F.lit(json.dumps(forest.features)), "settings": F.lit(json.dumps(asdict(forest.settings)))}
    )
    store.write_table(nodes.coalesce(1), path)  # a few nodes for each tree


def load_forest(spark: SparkSession, path: str) -> Forest:
    """The newest boosted model saved at ``path``; ``FileNotFoundError`` if there is none."""
    nodes = store.read_table(spark, path).orderBy("tree", "node").toPandas()
    features, settings = json.loads(nodes["features"][0]), ML.BoostedSettings(**json.loads(nodes["settings"][0]))
    return Forest(features, settings, nodes.drop(columns=["features", "settings"]))


def stored_forest(spark: SparkSession, path: str, fit: Callable[[], Forest]) -> Forest:
    """The boosted model at ``path``; fitted and saved there first when missing."""
    try:
        return load_forest(spark, path)
    except FileNotFoundError:
        save_forest(spark, path, fit())
        return load_forest(spark, path)


def stored_logistic(spark: SparkSession, path: str, fit: Callable[[], ML.LogisticFit]) -> ML.LogisticFit:
    """The logistic model at ``path``; fitted and saved there first when missing or incomplete."""
    if not store.exists(spark, f"{path}_coefficients/_SUCCESS"):  # written last
        ML.save_logistic(fit(), path)
    return ML.load_logistic(path)


def fit_logistic(spark: SparkSession, root: str, settings: ML.LogisticSettings | None = None) -> ML.LogisticFit:
    train = split_rows(spark, root, "train")
    weights = class_weight_table(train).where(F.col("mode") == "balanced").collect()
    LOG.info("logistic training rows by class and weight: %s", [(r["label"], r["rows"], r["weight"]) for r in weights])
    return ML.train_logistic(train, _features(), LABEL, settings)


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save and report the ranked coefficients of the weighted logistic model."""
    fit = fit_logistic(spark, root)
    ML.save_logistic(fit, _model_path(spark, root, "logistic"))
    rows = ML.logistic_coefficients(fit)
    return spark.createDataFrame(rows, "feature string, coefficient double, abs_coefficient double, rank int")


def cross_validate_logistic(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Per-fold exact ROC-AUC of the weighted logistic model, with mean and deviation."""
    train = split_rows(spark, root, "train")
    scores = TU.fold_scores(train, lambda d: ML.train_logistic(d, _features(), LABEL), _features(), LABEL, KEY, k, seed)
    per_fold = TU.fold_metrics(scores).where(F.col("part") == "valid")
    summary = TU.summarize_folds(per_fold)
    return summary.select(
        "fold", "rows", "positives", "roc_auc", F.col("roc_auc_std").alias("std")
    )


def logistic_model(spark: SparkSession, root: str) -> ML.LogisticFit:
    """The stored logistic model, fitted and stored first when missing."""
    return stored_logistic(spark, _model_path(spark, root, "logistic"), lambda: fit_logistic(spark, root))


def score_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Score every model-input account with the stored logistic model."""
    model = logistic_model(spark, root)
    scored = ML.score(model, model_rows(spark, root), [KEY, LABEL])
    out = scored.select(KEY, "score", "predicted", LABEL)
    return store.write_table(out, store.location(spark, root, "scored_logistic"))


def rescore_current_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Score all accounts as they are after the contract changes, beside their scores before.

    Nothing is learnt anew: the percentiles and medians behind the features are those stored
    with the model input, and scaler and coefficients those of the stored logistic model.  So an
    account without changes keeps its score.
    """
    before = score_accounts(spark, root)
    state = store.read_table(spark, store.location(spark, root, "model_input_state"))
    current = ingest.merge_contract_changes(spark, root)
    rows = FE.model_input(current, tables.account_usage(spark, root), tables.interactions(spark, root), state=state)
    scored = ML.score(logistic_model(spark, root), FE.fill_medians(rows, state), [KEY, LABEL])
    out = scored.join(before.select(KEY, F.col("score").alias("previous_score")), KEY, "left")
    return store.write_table(out.select(KEY, "score", "predicted", "previous_score", LABEL), store.location(spark, root, "rescored_logistic"))


# --- boosted trees ---------------------------------------------------------------------


def boosted_model(spark: SparkSession, root: str, name: str = "boosted") -> Forest:
    """A stored boosted model, one of ``BOOSTED``; fitted and stored first when missing."""
    path = _model_path(spark, root, name)
    try:
        return load_forest(spark, path)
    except FileNotFoundError:
        BOOSTED[name](spark, root)
        return load_forest(spark, path)


def _split_scores(model: Forest | ML.LogisticFit, spark: SparkSession, root: str) -> DataFrame:
    splits = recorded_splits(tables.score_log(spark, root)).where(F.col("split").isin("train", "test"))
    return ML.score(model, model_rows(spark, root).join(splits, KEY), [KEY, LABEL, "split"])


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the weighted boosted trees; judge them on the recorded splits."""
    model = ML.train_boosted(split_rows(spark, root, "train"), _features(), LABEL)
    save_forest(spark, _model_path(spark, root, "boosted"), model)
    scored = store.write_table(
        _split_scores(model, spark, root).select(F.lit("boosted").alias("model"), "split", KEY, F.col(LABEL).alias("label"), "score"),
        store.location(spark, root, "scored_boosted"),
    )
    m = ranking_metrics(scored, ["split"])
    return m.select("split", (F.col("P") + F.col("N")).alias("rows"), F.col("P").alias("positives"), "roc_auc", "average_precision")


def score_accounts_boosted(spark: SparkSession, root: str) -> DataFrame:
    """Every account's upsell probability under the stored boosted trees, ranked from the highest down."""
    scored = ML.score(boosted_model(spark, root), model_rows(spark, root), [KEY, LABEL])
    ranked = numbered(scored, [F.desc("score"), F.asc(KEY)], "rank").withColumn("rank", F.col("rank") + 1)
    return store.write_table(ranked.select(KEY, "score", "predicted", LABEL, "rank"), store.location(spark, root, "ranked_boosted"))


def cross_validate_boosted(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Per-fold exact ROC-AUC and average precision of the boosted trees."""
    train = split_rows(spark, root, "train")
    return TU.summarize_folds(TU.boosted_folds(train, _features(), LABEL, KEY, None, k, seed))


def early_stopping_boosted(spark: SparkSession, root: str, max_rounds: int = 500, patience: int = 30) -> DataFrame:
    """Best round, its validation AUC, rounds grown and the kept model's test AUC."""
    result, kept = TU.early_stopping(
        split_rows(spark, root, "train"), split_rows(spark, root, "test"), _features(), LABEL, KEY,
        ML.BoostedSettings(max_depth=4), max_rounds, patience,
    )
    save_forest(spark, _model_path(spark, root, "early_stopping"), kept)
    schema = "best_round int, best_val_auc double, rounds_trained int, test_roc_auc double"
    return spark.createDataFrame([(result["best_round"], result["best_val_auc"], result["rounds_trained"], result["test_roc_auc"])], schema)


# Search spaces over boosted-tree settings; each value list is ordered.
GRID_SPACE = {
    "max_depth": [3, 4, 5],
    "min_rows_per_node": [3, 5, 7],
    "row_subsample": [0.7, 0.8, 0.9],
    "feature_subsample": [0.7, 0.8, 0.9],
    "learning_rate": [0.03, 0.05, 0.1],
}
RANDOM_SPACE = {
    "trees": [100, 150, 200, 300],
    "max_depth": [2, 3, 4, 5, 6],
    "learning_rate": [0.01, 0.03, 0.05, 0.1, 0.2],
    "row_subsample": [0.6, 0.7, 0.8, 0.9, 1.0],
    "feature_subsample": [0.6, 0.7, 0.8, 0.9, 1.0],
    "min_rows_per_node": [1, 3, 5, 7, 10],
}
#: Searched before early stopping, which then finds the number of trees.
TUNE_SPACE = GRID_SPACE | {"row_subsample": [0.7, 0.8], "feature_subsample": [0.7, 0.8], "learning_rate": [0.05, 0.1]}
#: Searches vary the least number of rows, so the Hessian sum hardly limits nodes there.
SEARCH_BASE = ML.BoostedSettings(trees=150, min_hessian=1.0)
TUNE_BASE = ML.BoostedSettings(trees=100, min_hessian=1.0)

SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("candidate", T.IntegerType()),
        T.StructField("params", T.StringType()),
        T.StructField("mean_roc_auc", T.DoubleType()),
        T.StructField("std_roc_auc", T.DoubleType()),
        T.StructField("train_roc_auc", T.DoubleType()),
        T.StructField("gap", T.DoubleType()),
        T.StructField("refit_test_roc_auc", T.DoubleType()),
    ]
)


def _test_auc(model: Forest, spark: SparkSession, root: str) -> float | None:
    scored = ML.score(model, split_rows(spark, root, "test"), [KEY, LABEL]).withColumnRenamed(LABEL, "label").withColumn("g", F.lit(1))
    return ranking_metrics(scored, ["g"]).first()["roc_auc"]


def _search_report(spark: SparkSession, root: str, results: list[dict], name: str, folds_train: DataFrame) -> DataFrame:
    best = results[0]
    refit = ML.train_boosted(folds_train, _features(), LABEL, replace(SEARCH_BASE, **best["params"]))
    save_forest(spark, _model_path(spark, root, name), refit)
    test_auc = _test_auc(refit, spark, root)
    rows = [
        (
            d["rank"], d["candidate"], json.dumps(d["params"], sort_keys=True), d["mean_auc"], d["std_auc"], d["train_auc"], d["gap"],
            test_auc if d["rank"] == 1 else None,
        )
        for d in results
    ]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def grid_search_boosted(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Every setting of the grid, ranked by mean cross-validated ROC-AUC; the best refitted."""
    train = split_rows(spark, root, "train")
    results = TU.search(train, _features(), TU.grid(GRID_SPACE), SEARCH_BASE, LABEL, KEY, k)
    return _search_report(spark, root, results, "grid_search", train)


def random_search_boosted(spark: SparkSession, root: str, n_iter: int = 50, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded random settings, ranked by mean cross-validated ROC-AUC; the best refitted."""
    train = split_rows(spark, root, "train")
    candidates = TU.random_candidates(RANDOM_SPACE, n_iter, seed)
    results = TU.search(train, _features(), candidates, SEARCH_BASE, LABEL, KEY, k)
    return _search_report(spark, root, results, "random_search", train)


def tune_then_stop(spark: SparkSession, root: str, k: int = 3, seed: int = 42, max_rounds: int = 500, patience: int = 30) -> DataFrame:
    """Grid search on 80% of training rows, then early stopping of the winner on the rest."""
    features = _features()
    train = split_rows(spark, root, "train")
    parts = stratified_split(train.select(KEY, LABEL, *features), KEY, LABEL, 0.2, seed)
    tune_rows = parts.where(F.col("split") == "train").drop("split")
    results = TU.search(tune_rows, features, TU.grid(TUNE_SPACE), TUNE_BASE, LABEL, KEY, k)
    best = replace(TUNE_BASE, **results[0]["params"])
    stopped, kept = TU.early_stopping(
        train, split_rows(spark, root, "test"), features, LABEL, KEY, best, max_rounds, patience, 0.2, seed
    )
    save_forest(spark, _model_path(spark, root, "tune_then_stop"), kept)
    row = (json.dumps(results[0]["params"], sort_keys=True), results[0]["mean_auc"], stopped["best_round"], stopped["best_val_auc"],
           stopped["rounds_trained"], stopped["test_roc_auc"])
    schema = "params string, cv_roc_auc double, best_round int, best_val_auc double, rounds_trained int, test_roc_auc double"
    return spark.createDataFrame([row], schema)


#: Boosted models that are kept, with the job that fits each.
BOOSTED = {
    "boosted": train_boosted_trees,
    "early_stopping": early_stopping_boosted,
    "grid_search": grid_search_boosted,
    "random_search": random_search_boosted,
    "tune_then_stop": tune_then_stop,
}


# --- the models side by side -----------------------------------------------------------


def tree_importance(spark: SparkSession, root: str) -> DataFrame:
    """Normalised importances of all boosted models, ranked per model."""
    rows = []
    for name in BOOSTED:
        found = sorted(ML.tree_importances(boosted_model(spark, root, name), name), key=lambda row: (-row[2], row[1]))
        rows += [(*row, rank) for rank, row in enumerate(found, 1)]
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


def model_params(spark: SparkSession, root: str) -> DataFrame:
    """Settings of the logistic and all boosted models as (model, param, value) text."""
    settings = {"logistic": logistic_model(spark, root).settings} | {name: boosted_model(spark, root, name).settings for name in BOOSTED}
    rows = [(name, param, value) for name, found in settings.items() for param, value in found.as_params().items()]
    return spark.createDataFrame(rows, "model string, param string, value string")


def compare_trained_models(spark: SparkSession, root: str) -> DataFrame:
    """All models on the same training and test rows, ranked by a blend of test ROC-AUC, train-test gap and F1."""
    models = {"logistic": logistic_model(spark, root)} | {name: boosted_model(spark, root, name) for name in BOOSTED}
    scored = None
    for name, model in models.items():
        scores = _split_scores(model, spark, root).select(
            KEY, F.lit(name).alias("model"), F.lit(1).alias("model_version"), "split", "score", F.current_timestamp().alias("scored_at"), F.col(LABEL).alias("label")
        )
        scored = scores if scored is None else scored.unionByName(scores)
    scored = store.write_table(scored, store.location(spark, root, "scored_models"))
    metrics = store.write_table(M.evaluate(scored), store.location(spark, root, "model_metrics"))
    test = metrics.where(F.col("split") == "test").select(
        "model", *(F.col(name).alias(f"test_{name}") for name in ("average_precision", "precision", "recall"))
    )
    ranked = M.leaderboard(metrics, "boosted", 1).join(test, "model").withColumn("train_roc_auc", F.col("gap") + F.col("test_roc_auc"))
    names = ["train_roc_auc", "test_roc_auc", "gap", "test_average_precision", "test_precision", "test_recall", "test_f1", "overall", "auc_gain_pct", "rank"]
    return store.write_table(ranked.select("model", *names), store.location(spark, root, "model_comparison"))


def scaler(spark: SparkSession, root: str) -> SQLTransformer:
    return SQLTransformer.load(store.location(spark, root, "scaler"))
