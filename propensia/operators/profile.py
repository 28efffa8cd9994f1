"""Profiling operators: sizes, nulls, statistics, counts, duplicates, coverage.

Each operator is a single aggregate (or a short chain of them) whose output is
bounded by the number of columns, values or bins, so only small results ever
leave the executors.  Wide reports are produced by one ``agg`` over all
columns and then turned long with ``stack``/``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, type, row and column count, null count."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)
        ]
        wide = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
        parts.append(
            wide.select(F.col("_rows").alias("row_count"), F.inline(F.array(*entries))).select(
                F.lit(name).alias("tbl"),
                "column_name",
                "position",
                "data_type",
                "row_count",
                F.lit(len(fields)).alias("column_count"),
                "null_count",
            )
        )
    return _union_all(parts)


def describe(df: DataFrame, tbl: str, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column.

    Exact quartiles use ``percentile``, which keeps a value-to-count map per
    column; that suits the bounded-cardinality feed columns described here.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"q{i}")[0].alias("p25"),
            F.col(f"q{i}")[1].alias("p50"),
            F.col(f"q{i}")[2].alias("p75"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.lit(tbl).alias("tbl"), F.inline(F.array(*entries)))


def value_text(col: Column) -> Column:
    """A value as text: numbers in decimal, dates as YYYY-MM-DD."""
    return col.cast("string")


def value_counts(df: DataFrame, tbl: str, columns: list[str]) -> DataFrame:
    """Count and share of each non-null value of each listed column."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), value_text(F.col(c)).alias("value")) for c in columns]
    )
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    return counts.join(totals, "column_name").select(
        F.lit(tbl).alias("tbl"), "column_name", "value", "count", (F.col("count") / F.col("_total")).alias("share")
    )


def class_balance(df: DataFrame, label: str = "has_done_upselling") -> DataFrame:
    """Positives, negatives, positive rate and negative-to-positive ratio."""
    counts = df.agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives")
    )
    return counts.select(
        "positives",
        "negatives",
        F.try_divide(F.col("positives"), F.col("positives") + F.col("negatives")).cast("double").alias("positive_rate"),
        F.try_divide(F.col("negatives"), F.col("positives")).cast("double").alias("neg_pos_ratio"),
    )


def distinct_counts(df: DataFrame, tbl: str, columns: list[str]) -> DataFrame:
    """Exact distinct non-null count and null count per column."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count_distinct(F.col(c)).alias(f"d{i}"), F.count_if(F.col(c).isNull()).alias(f"n{i}")]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(columns)
    ]
    return wide.select(F.lit(tbl).alias("tbl"), F.inline(F.array(*entries)))


def distinct_values(df: DataFrame, tbl: str, column: str) -> DataFrame:
    """Distinct non-null values of one column, as text."""
    return (
        df.select(value_text(F.col(column)).alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
        .select(F.lit(tbl).alias("tbl"), F.lit(column).alias("column_name"), "value")
    )


def duplicate_keys(df: DataFrame, tbl: str, keys: list[str]) -> DataFrame:
    """Rows beyond the first per key value and per whole-row value.

    One shuffle groups identical rows; a second, smaller aggregate rolls the
    row groups up to keys.  Nulls compare equal, as in GROUP BY.
    """
    all_cols = [F.col(f"`{c}`") for c in df.columns]
    exact = df.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = exact.groupBy(*keys).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        (F.sum("_rows") - F.count(F.lit(1))).alias("extra_key_rows"),
        (F.sum("_rows") - F.sum("_variants")).alias("extra_exact_rows"),
    ).select(
        F.lit(tbl).alias("tbl"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.coalesce(F.col("extra_key_rows"), F.lit(0)).cast("bigint").alias("extra_key_rows"),
        F.coalesce(F.col("extra_exact_rows"), F.lit(0)).cast("bigint").alias("extra_exact_rows"),
    )


def key_coverage(left: DataFrame, right: DataFrame, left_key: str, right_key: str, pair: str) -> DataFrame:
    """Distinct keys on the left only, the right only, and on both sides.

    Both sides are reduced to distinct keys with a side marker and grouped
    once, which is a full outer join of the key sets without its row blow-up.
    """
    sides = left.select(F.col(left_key).alias("_k"), F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(F.col(right_key).alias("_k"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    marks = sides.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.max("_l").alias("l"), F.max("_r").alias("r"))
    return marks.agg(
        F.count_if((F.col("l") == 1) & (F.col("r") == 0)).alias("left_only"),
        F.count_if((F.col("l") == 0) & (F.col("r") == 1)).alias("right_only"),
        F.count_if((F.col("l") == 1) & (F.col("r") == 1)).alias("both"),
    ).select(F.lit(pair).alias("pair"), "left_only", "right_only", "both")


def histogram(df: DataFrame, column: str, bins: int = 50, count_name: str = "count") -> DataFrame:
    """Equal-width histogram over [min, max] with every bin listed.

    Bins include their left edge, the last also its right; when min = max the
    range is widened to [min - 0.5, max + 0.5].  The range is a scalar
    subquery, so the whole report is one lazy plan.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    lo_raw = values.select(F.min("x")).scalar()
    hi_raw = values.select(F.max("x")).scalar()
    lo = F.when(lo_raw == hi_raw, lo_raw - F.lit(0.5)).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + F.lit(0.5)).otherwise(hi_raw)
    width = (hi - lo) / F.lit(float(bins))
    binned = values.select(
        F.least(F.floor((F.col("x") - lo) / width).cast("int") + F.lit(1), F.lit(bins)).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("_n"))
    spine = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - F.lit(1)) * width).alias("lo"),
            F.when(F.col("bin") == F.lit(bins), hi).otherwise(lo + F.col("bin") * width).alias("hi"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_name),
        )
        .where(lo_raw.isNotNull())
    )


def box_stats(df: DataFrame, column: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and the number of outliers."""
    x = F.col(column).cast("double")
    values = df.select(x.alias("x")).where(F.col("x").isNotNull())
    quart = values.agg(F.percentile("x", [0.25, 0.5, 0.75]).alias("q"))
    q1 = quart.select(F.col("q")[0]).scalar()
    q3 = quart.select(F.col("q")[2]).scalar()
    med = quart.select(F.col("q")[1]).scalar()
    iqr = q3 - q1
    low_fence = q1 - F.lit(1.5) * iqr
    high_fence = q3 + F.lit(1.5) * iqr
    return values.agg(
        F.min(F.when(F.col("x") >= low_fence, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= high_fence, F.col("x"))).alias("upper_whisker"),
        F.count_if((F.col("x") < low_fence) | (F.col("x") > high_fence)).alias("outliers"),
    ).select(
        q1.alias("q1"),
        med.alias("median"),
        q3.alias("q3"),
        iqr.alias("iqr"),
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null when either side is constant or fewer than two rows remain; built
    from covariance and variances with ``try_divide`` so that ANSI mode does
    not raise on a zero variance.
    """
    xs = F.when(y.isNotNull(), x.cast("double"))
    ys = F.when(x.isNotNull(), y.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.sqrt(F.var_samp(xs) * F.var_samp(ys)))


def correlation_matrix(df: DataFrame, columns: list[str], missing: str = "pairwise") -> DataFrame:
    """Pearson correlation and rows used for every ordered pair of columns."""
    if missing not in ("pairwise", "listwise"):
        raise ValueError("missing must be 'pairwise' or 'listwise'")
    data = df.dropna(subset=columns) if missing == "listwise" else df
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            aggs += [
                pearson(F.col(a), F.col(b)).alias(f"r{i}_{j}"),
                F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"n{i}_{j}"),
            ]
    wide = data.agg(*aggs)
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            pairs.append(
                F.struct(
                    F.lit(a).alias("col_a"),
                    F.lit(b).alias("col_b"),
                    F.col(f"r{lo}_{hi}").alias("corr"),
                    F.col(f"n{lo}_{hi}").alias("n_used"),
                )
            )
    return wide.select(F.inline(F.array(*pairs)))


def target_correlations(df: DataFrame, columns: list[str], label: str = "has_done_upselling") -> DataFrame:
    """Correlation of each column with the label, ranked by signed value."""
    wide = df.agg(*[pearson(F.col(c), F.col(label)).alias(f"r{i}") for i, c in enumerate(columns)])
    long = wide.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("corr")) for i, c in enumerate(columns)]))
    )
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column_name"))
    # The window runs over one row per column: a bounded table.
    return long.select("column_name", "corr", F.row_number().over(w).alias("rank"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
