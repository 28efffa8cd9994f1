"""Ranking and classification metrics over a scored table.

The scored table has one row per (model, model_version, split, account_id)
with a 0/1 ``label`` and a ``score``.  Every metric groups by
(model, model_version, split), so one job evaluates all models at once.

Exact ROC-AUC and average precision come from the threshold counts: scores
are first reduced to one row per distinct score with its positive and negative
counts (a map-side-combined aggregate), then cumulative counts from the top
are computed with the bucketed running totals of :mod:`ordered`, never with a
window over a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from propensia.operators.ordered import quantile_buckets, running_totals

GROUP = ["model", "model_version", "split"]


def scored_rows(score_log: DataFrame, contracts: DataFrame, label: str = "has_done_upselling") -> DataFrame:
    """Label logged scores with the contract's outcome.

    Repeated log rows count once, null scores are dropped and accounts missing
    from contracts are dropped.  Both inputs are clustered by ``account_id``
    once: the de-duplication of each side reuses that partitioning and so does
    the join, so the score log is shuffled a single time.
    """
    scores = (
        score_log.where(F.col("score").isNotNull())
        .repartition("account_id")
        .dropDuplicates(["account_id", "model", "model_version"])
    )
    labels = contracts.select("account_id", F.col(label).alias("label")).dropDuplicates(["account_id"])
    return scores.join(labels, "account_id", "inner").select(
        "model", "model_version", "split", "account_id", F.col("label").cast("int").alias("label"), "score"
    )


def score_counts(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Positive and negative rows per group and distinct score."""
    return scored.groupBy(*group, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def threshold_counts(scored: DataFrame, group: list[str] = GROUP, with_next: bool = False, bucket: Column | None = None) -> DataFrame:
    """Per group and distinct score: pos, neg and cumulative tp, fp from the top.

    ``bucket`` is an integer that never falls as scores rise and that parts them evenly; by
    default scores are parted at their approximate quantiles.
    """
    counts = score_counts(scored, group)
    counts = quantile_buckets(counts, "score") if bucket is None else counts.withColumn("_bucket", bucket.cast("int"))
    ran = running_totals(counts, group, "score", ["pos", "neg"], descending=True, next_cols=["pos", "neg"] if with_next else None)
    out = ran.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp").drop("_bucket")
    return out


def group_totals(counts: DataFrame, group: list[str] = GROUP) -> DataFrame:
    return counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def ranking_metrics(scored: DataFrame, group: list[str] = GROUP, bucket: Column | None = None) -> DataFrame:
    """Exact ROC-AUC (ties count half) and step-wise average precision per group; for ``bucket`` see ``threshold_counts``."""
    tc = threshold_counts(scored, group, bucket=bucket)
    sums = tc.groupBy(*group).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / F.lit(2.0))).alias("_auc_num"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap_num"),
    )
    return sums.select(
        *group,
        F.col("P"),
        F.col("N"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc_num") / F.col("P") / F.col("N")).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap_num") / F.col("P")).alias("average_precision"),
    )


def roc_auc(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    return ranking_metrics(scored, group).select(*group, "roc_auc")


def average_precision(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    return ranking_metrics(scored, group).select(*group, "average_precision")


def _safe_ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, group: list[str] = GROUP) -> DataFrame:
    """TN, FP, FN, TP per group; predicted positive when score > threshold."""
    pred = F.col("score") > F.lit(threshold)
    pos = F.col("label") == 1
    return scored.groupBy(*group).agg(
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    )


def _prf(tp, fp, fn):
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    f1 = _safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    return precision, recall, f1


def precision_recall_f1(scored: DataFrame, threshold: float = 0.5, group: list[str] = GROUP) -> DataFrame:
    cm = confusion_matrix(scored, threshold, group)
    p, r, f = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return cm.select(*group, p.alias("precision"), r.alias("recall"), f.alias("f1"))


def classification_report(scored: DataFrame, threshold: float = 0.5, group: list[str] = GROUP) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    cm = confusion_matrix(scored, threshold, group)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1, f1 = _prf(tp, fp, fn)
    p0, r0, f0 = _prf(tn, fn, fp)
    s1 = tp + fn
    s0 = tn + fp
    total = s0 + s1
    acc = _safe_ratio(tp + tn, total)
    w0 = _safe_ratio(s0, total)
    w1 = _safe_ratio(s1, total)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row_label"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", w0 * p0 + w1 * p1, w0 * r0 + w1 * r1, w0 * f0 + w1 * f1, total),
    )
    return cm.select(*group, F.inline(rows))


def evaluate(scored: DataFrame, threshold: float = 0.5, group: list[str] = GROUP) -> DataFrame:
    """One row per group: counts, confusion, precision, recall, F1, ROC-AUC, AP."""
    cm = confusion_matrix(scored, threshold, group)
    p, r, f = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    rank = ranking_metrics(scored, group)
    base = cm.select(
        *group,
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("rows"),
        (F.col("fn") + F.col("tp")).alias("positives"),
        "tn",
        "fp",
        "fn",
        "tp",
        p.alias("precision"),
        r.alias("recall"),
        f.alias("f1"),
    )
    return base.join(rank.select(*group, "roc_auc", "average_precision"), group, "left")


def overfit_check(metrics: DataFrame, limit: float = 0.05) -> DataFrame:
    """Train-minus-test gaps per model version with a verdict."""
    tr = metrics.where(F.col("split") == "train").select(
        "model", "model_version",
        F.col("roc_auc").alias("train_roc_auc"),
        F.col("average_precision").alias("_tr_ap"),
        F.col("f1").alias("_tr_f1"),
    )
    te = metrics.where(F.col("split") == "test").select(
        "model", "model_version",
        F.col("roc_auc").alias("test_roc_auc"),
        F.col("average_precision").alias("_te_ap"),
        F.col("f1").alias("_te_f1"),
    )
    both = tr.join(te, ["model", "model_version"], "inner")
    gap = F.col("train_roc_auc") - F.col("test_roc_auc")
    return both.select(
        "model",
        "model_version",
        "train_roc_auc",
        "test_roc_auc",
        gap.alias("auc_gap"),
        (F.col("_tr_ap") - F.col("_te_ap")).alias("ap_gap"),
        (F.col("_tr_f1") - F.col("_te_f1")).alias("f1_gap"),
        F.when(gap.isNull(), F.lit(None).cast("string"))
        .when(gap > F.lit(limit), F.lit("overfit"))
        .otherwise(F.lit("ok"))
        .alias("verdict"),
    )


def compare_models(metrics: DataFrame, auc_first: str = "logit", gap_first: str = "gbt") -> DataFrame:
    """Rank versions by test ROC-AUC (with margin) and by smallest gap.

    ``metrics`` holds one row per model version and split, so the windows here
    run over a table bounded by the number of model versions.
    """
    tr = metrics.where(F.col("split") == "train").select("model", "model_version", F.col("roc_auc").alias("_tr"))
    te = metrics.where((F.col("split") == "test") & F.col("roc_auc").isNotNull()).select(
        "model", "model_version", F.col("roc_auc").alias("test_roc_auc")
    )
    t = te.join(tr, ["model", "model_version"], "left").withColumn("gap", F.col("_tr") - F.col("test_roc_auc"))
    auc_w = Window.orderBy(
        F.col("test_roc_auc").desc(), (F.col("model") != F.lit(auc_first)).cast("int"), F.col("model_version"), F.col("model")
    )
    gap_w = Window.orderBy(
        F.col("gap").asc_nulls_last(), (F.col("model") != F.lit(gap_first)).cast("int"), F.col("model_version"), F.col("model")
    )
    ranked = t.withColumn("auc_rank", F.row_number().over(auc_w)).withColumn("gap_rank", F.row_number().over(gap_w))
    nxt = Window.orderBy("auc_rank")
    return ranked.select(
        "model",
        "model_version",
        "test_roc_auc",
        "gap",
        "auc_rank",
        (F.col("test_roc_auc") - F.lead("test_roc_auc").over(nxt)).alias("margin"),
        "gap_rank",
    )


def leaderboard(metrics: DataFrame, baseline_model: str = "logit", baseline_version: int = 1) -> DataFrame:
    """Blend test ROC-AUC, gap and F1 into one score per model version."""
    tr = metrics.where(F.col("split") == "train").select("model", "model_version", F.col("roc_auc").alias("_tr"))
    te = metrics.where(F.col("split") == "test").select(
        "model", "model_version", F.col("roc_auc").alias("test_roc_auc"), F.col("f1").alias("test_f1")
    )
    t = te.join(tr, ["model", "model_version"], "inner").withColumn("gap", F.col("_tr") - F.col("test_roc_auc"))
    everything = Window.partitionBy()
    t = (
        t.withColumn("_max_auc", F.max("test_roc_auc").over(everything))
        .withColumn("_max_gap", F.max("gap").over(everything))
        .withColumn("_max_f1", F.max("test_f1").over(everything))
        .withColumn(
            "_base",
            F.max(
                F.when(
                    (F.col("model") == F.lit(baseline_model)) & (F.col("model_version") == F.lit(baseline_version)),
                    F.col("test_roc_auc"),
                )
            ).over(everything),
        )
    )
    gap_term = F.when(F.col("_max_gap") <= 0, F.lit(0.3)).otherwise(F.lit(0.3) * (F.lit(1.0) - F.col("gap") / F.col("_max_gap")))
    f1_term = F.when(F.col("_max_f1") == 0, F.lit(0.0)).otherwise(F.lit(0.2) * F.col("test_f1") / F.col("_max_f1"))
    overall = F.lit(0.5) * F.try_divide(F.col("test_roc_auc"), F.col("_max_auc")) + gap_term + f1_term
    t = t.withColumn("overall", overall)
    rank_w = Window.orderBy(F.col("overall").desc_nulls_last(), F.col("model"), F.col("model_version"))
    return t.select(
        "model",
        "model_version",
        "test_roc_auc",
        "gap",
        "test_f1",
        "overall",
        (F.lit(100.0) * F.try_divide(F.col("test_roc_auc") - F.col("_base"), F.col("_base"))).alias("auc_gain_pct"),
        F.row_number().over(rank_w).alias("rank"),
    )


def roc_curve(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """ROC points from (0, 0) at threshold +inf, intermediate equal steps dropped."""
    tc = threshold_counts(scored, group, with_next=True)
    totals = tc.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    tc = tc.join(totals, group).where((F.col("P") > 0) & (F.col("N") > 0))
    # A point is redundant when its step from the previous point equals the
    # step to the next one; the last point is always kept.
    same_step = (F.col("next_pos") == F.col("pos")) & (F.col("next_neg") == F.col("neg"))
    kept = tc.where(F.col("next_pos").isNull() | ~same_step).withColumn("_one", F.lit(1))
    kept = quantile_buckets(kept, "score")
    numbered = running_totals(kept, group, "score", ["_one"], descending=True)
    points = numbered.select(
        *group,
        F.col("cum__one").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"),
        (F.col("tp") / F.col("P")).alias("tpr"),
    )
    start = totals.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *group,
        F.lit(0).alias("point"),
        F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return start.unionByName(points)


def pr_curve(scored: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Precision and recall at every distinct score, plus the (1, 0) end row."""
    tc = threshold_counts(scored, group)
    totals = tc.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).where(F.col("P") > 0)
    base = (F.col("P") / (F.col("P") + F.col("N"))).alias("base_rate")
    points = tc.join(totals, group).select(
        *group,
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("P")).alias("recall"),
        base,
    )
    end = totals.select(
        *group, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"), base
    )
    return points.unionByName(end)


def top_targets(scored: DataFrame, k: int = 10, split: str = "test") -> DataFrame:
    """The k highest-scoring rows per model version, ties by account id.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most k rows per model version.
    """
    w = Window.partitionBy("model", "model_version").orderBy(F.col("score").desc(), F.col("account_id").asc())
    return (
        scored.where(F.col("split") == F.lit(split))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("model", "model_version", "rank", "account_id", "score", F.col("label").alias("has_done_upselling"))
    )


def _per_threshold(scored: DataFrame, thresholds: list[float], group: list[str]) -> DataFrame:
    aggs = []
    for i, t in enumerate(thresholds):
        hit = F.col("score") >= F.lit(t)
        aggs += [F.count_if(hit).alias(f"t{i}"), F.count_if(hit & (F.col("label") == 1)).alias(f"c{i}")]
    wide = scored.groupBy(*group).agg(F.count_if(F.col("label") == 1).alias("_P"), *aggs)
    entries = [
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"t{i}").alias("targeted"), F.col(f"c{i}").alias("hits"))
        for i, t in enumerate(thresholds)
    ]
    return wide.select(*group, "_P", F.inline(F.array(*entries))).where(F.col("targeted") > 0)


def targeting_table(scored: DataFrame, thresholds=(0.1, 0.2, 0.3, 0.5), group: list[str] = GROUP) -> DataFrame:
    """Audience and conversion at score >= each threshold, in one pass."""
    t = _per_threshold(scored, list(thresholds), group)
    return t.select(
        *group, "threshold", "targeted", F.col("hits").alias("conversions"),
        (F.col("hits") / F.col("targeted")).alias("conversion_rate"),
    )


def threshold_sweep(
    scored: DataFrame, thresholds=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7), group: list[str] = GROUP
) -> DataFrame:
    """Precision, recall, F1 and audience at score >= each threshold."""
    t = _per_threshold(scored, list(thresholds), group)
    precision = F.col("hits") / F.col("targeted")
    recall = _safe_ratio(F.col("hits"), F.col("_P"))
    return t.select(
        *group, "threshold", "targeted", precision.alias("precision"), recall.alias("recall"),
        _safe_ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def score_histogram(scored: DataFrame, bins: int = 50, group: list[str] = GROUP) -> DataFrame:
    """Equal-width score histogram per group and label, empty bins included."""
    keys = group + ["label"]
    stats = scored.groupBy(*keys).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    stats = stats.select(
        *keys,
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo_"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi_"),
    ).withColumn("w_", (F.col("hi_") - F.col("lo_")) / F.lit(float(bins)))
    # stats has one row per group and label; the join is broadcast at runtime.
    binned = scored.join(stats, keys).select(
        *keys, F.least(F.floor((F.col("score") - F.col("lo_")) / F.col("w_")).cast("int") + 1, F.lit(bins)).alias("bin")
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("_n"))
    spine = stats.select(*keys, "lo_", "hi_", "w_", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return spine.join(counts, keys + ["bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo_") + (F.col("bin") - 1) * F.col("w_")).alias("lo"),
        F.when(F.col("bin") == bins, F.col("hi_")).otherwise(F.col("lo_") + F.col("bin") * F.col("w_")).alias("hi"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("count"),
    )


def binned_roc_auc(scored: DataFrame, max_thresholds: int = 1000, group: list[str] = GROUP) -> DataFrame:
    """ROC-AUC from at most ``max_thresholds`` score bins per group.

    A group's bins lie between approximate quantiles of its scores, so they hold about
    equally many rows however the scores are spread.  A score that equals a quantile has a
    bin of its own, which keeps frequent scores apart from their neighbours.  Ties inside
    a bin count half.
    """
    parts = max(max_thresholds // 2, 2)
    quantiles = scored.groupBy(*group).agg(
        F.array_distinct(F.percentile_approx("score", [i / parts for i in range(1, parts)], 10_000)).alias("_edges")
    )

    def edge(place: Column) -> Column:
        return F.get("_edges", place)

    # The number of edges below the score, by binary search.
    halves = F.array(*(F.lit(1 << i) for i in reversed(range(parts.bit_length()))))
    below = F.aggregate(halves, F.lit(0), lambda at, step: F.when(edge(at + step - 1) < F.col("score"), at + step).otherwise(at))
    binned = scored.join(quantiles, group).select(*group, "label", "score", "_edges", below.alias("_below"))
    on_edge = F.coalesce(edge(F.col("_below")) == F.col("score"), F.lit(False)).cast("int")
    merged = (
        binned.select(*group, "label", (2 * F.col("_below") + on_edge).alias("coarse"))
        .groupBy(*group, "coarse")
        .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    )
    wc = Window.partitionBy(*group).orderBy(F.col("coarse").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = merged.withColumn("tp", F.sum("pos").over(wc))
    sums = cum.groupBy(*group).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / F.lit(2.0))).alias("_num"),
    )
    return sums.select(
        *group,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_num") / F.col("P") / F.col("N")).alias("roc_auc_approx"),
    )
