"""Profiles of the raw applicant and repayment files.

Profiling reads every raw row, before deduplication, and adds AGE_YEARS and the
profiling EMPLOYED_YEARS (the not-employed placeholder becomes missing).  Each
profile is one or two aggregate passes; per-column statistics go through one
``unpivot`` and one grouped aggregate rather than one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.years import age_years, employed_years, sentinel_to_null
from riskloom.operators.ranking import exact_quantiles
from riskloom.session import stored

# The five numeric columns that the profile summarises, correlates and plots.
PROFILE_NUMERIC = ["CNT_CHILDREN", "AMT_INCOME_TOTAL", "AGE_YEARS", "EMPLOYED_YEARS", "CNT_FAM_MEMBERS"]

QUARTILES = [0.25, 0.5, 0.75]

# Columns whose value frequencies are profiled, per raw table.
APPLICATION_FREQUENCY_COLUMNS = ["NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE"]
BAR_CHART_COLUMNS = ["CODE_GENDER", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE"]


def with_profile_years(apps: DataFrame) -> DataFrame:
    """Add AGE_YEARS and the profiling EMPLOYED_YEARS (negative -> null)."""
    return apps.withColumn("AGE_YEARS", age_years("DAYS_BIRTH")).withColumn(
        "EMPLOYED_YEARS", sentinel_to_null(employed_years("DAYS_EMPLOYED"))
    )


def _long(df: DataFrame, columns: Sequence[str], value_type: str = "double") -> DataFrame:
    """(column_name, value) rows for ``columns``, values cast to one type."""
    return df.select(*[F.col(c).cast(value_type).alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )


def preview(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k, not a full sort)."""
    return df.orderBy(order).limit(n)


def table_shape(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias("n_rows")).select(
        F.lit(name).alias("table_name"), F.col("n_rows").cast("long"), F.lit(len(df.columns)).cast("int").alias("n_cols")
    )


def schema_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark SQL type name and non-null count."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(t).alias("data_type"), F.col(f"c{i}").cast("long").alias("non_null"))
        for i, (c, t) in enumerate(df.dtypes)
    ])
    return counts.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column, in column order: rows where it is null (zero counts kept)."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("n_null"))
        for i, c in enumerate(df.columns)
    ])
    return counts.select(F.inline(rows))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n) over non-null values, compared exactly."""
    return (
        _long(df, columns, "string")
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").cast("long").alias("n"))
    )


def rank_frequencies(counts: DataFrame) -> DataFrame:
    """Add ``rank`` per column: n descending, ties by value in code-point order.
    Runs on the aggregated counts (one row per distinct value)."""
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def category_counts(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """Per column and non-null value: count and 1-based rank of the value's first
    row in file order (the order a bar chart of raw values shows)."""
    longf = df.select(order, *columns).unpivot([order], list(columns), "column_name", "value")
    agg = (longf.where(F.col("value").isNotNull())
           .groupBy("column_name", "value")
           .agg(F.count("*").cast("long").alias("n"), F.min(order).alias("_first")))
    w = Window.partitionBy("column_name").orderBy("_first")
    return agg.withColumn("position", F.row_number().over(w).cast("int")).drop("_first")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std (null for one value), min, exact quartiles with
    linear interpolation, max -- per column over its non-null values.

    The quartiles come from the counts of the distinct values, which no single
    task holds as a whole.
    """
    longf = _long(df, columns)
    stats = longf.groupBy("column_name").agg(
        F.count("value").cast("long").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    values = longf.where("value is not null").groupBy("column_name", F.col("value").alias("v")).agg(F.count("*").alias("f"))
    quartiles = exact_quantiles(stored(values, "value-counts"), "column_name", QUARTILES).withColumnRenamed("quantiles", "_q")
    return stats.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``column`` over its non-null values.

    The range is [min, max] (widened by 0.5 each way for a constant column).
    Bins are half-open except the last, which holds the maximum.  The index is
    computed as ``floor((x - lo) * bins / (hi - lo))`` and then moved by one when
    ``x`` falls outside the bin's edges ``lo + i * w``, so floating-point
    rounding never misplaces a value at an edge.  Empty bins are kept.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    # The two bounds are one small aggregate; they become literals of the plan.
    lo0, hi0 = values.agg(F.min("x"), F.max("x")).first()
    spark = values.sparkSession
    if lo0 is None:
        return spark.createDataFrame([], "column_name string, bin int, lo double, hi double, n long")
    lo_v, hi_v = (lo0 - 0.5, hi0 + 0.5) if lo0 == hi0 else (lo0, hi0)
    lo, hi = F.lit(lo_v), F.lit(hi_v)
    width = (hi - lo) / bins

    def edge(i):
        return lo + i * width

    raw = F.floor((F.col("x") - lo) * (F.lit(bins) / (hi - lo))).cast("int")
    clamped = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    idx = (
        F.when(F.col("x") < edge(clamped), clamped - 1)
        .when((F.col("x") >= edge(clamped + 1)) & (clamped != bins - 1), clamped + 1)
        .otherwise(clamped)
    )
    counts = values.select(idx.alias("bin")).groupBy("bin").agg(F.count("*").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.lit(column).alias("column_name"),
            "bin",
            edge(F.col("bin")).alias("lo"),
            edge(F.col("bin") + 1).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows.

    One aggregate computes ``regr_sxy``/``regr_sxx``/``regr_syy`` for each
    unordered pair; r is null for a constant column or fewer than two rows
    (``corr`` would raise a division error under ANSI mode instead).
    """
    cols = list(columns)
    exprs = []
    pairs = []
    for i, x in enumerate(cols):
        for j in range(i, len(cols)):
            y = cols[j]
            xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
            exprs += [
                F.regr_sxy(yc, xc).alias(f"sxy_{i}_{j}"),
                F.regr_sxx(yc, xc).alias(f"sxx_{i}_{j}"),
                F.regr_syy(yc, xc).alias(f"syy_{i}_{j}"),
            ]
            pairs.append((i, j))
    sums = df.agg(*exprs)
    entries = []
    for i, j in pairs:
        sxy, sxx, syy = F.col(f"sxy_{i}_{j}"), F.col(f"sxx_{i}_{j}"), F.col(f"syy_{i}_{j}")
        if i == j:
            r = F.when(sxx > 0, F.lit(1.0))
        else:
            r = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        entries.append(F.struct(F.lit(cols[i]).alias("x"), F.lit(cols[j]).alias("y"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("x"), F.lit(cols[i]).alias("y"), r.alias("r")))
    return sums.select(F.inline(F.array(*entries)))


def box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Quartiles (linear interpolation) and whiskers of ``value`` per ``by`` group.

    Values are first counted per (group, value); the quartiles and the whiskers
    read that compact table instead of the raw rows.  Whiskers are the most extreme values within
    1.5 IQR of the box; ``n_outside`` counts rows beyond them.  Null groups and
    null values are dropped.
    """
    freq = stored(
        df.where(F.col(by).isNotNull() & F.col(value).isNotNull())
        .groupBy(F.col(by).cast("string").alias("group_value"), F.col(value).cast("double").alias("v"))
        .agg(F.count("*").alias("f")), "value-counts")
    quart = exact_quantiles(freq, "group_value", QUARTILES).withColumnRenamed("quantiles", "_q").select(
        "group_value", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    fenced = freq.join(quart, "group_value").withColumn("_iqr", F.col("q3") - F.col("q1"))
    low_fence = F.col("q1") - 1.5 * F.col("_iqr")
    high_fence = F.col("q3") + 1.5 * F.col("_iqr")
    inside = (F.col("v") >= low_fence) & (F.col("v") <= high_fence)
    return fenced.groupBy("group_value", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("low_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("high_whisker"),
        F.sum(F.when(~inside, F.col("f")).otherwise(0)).cast("long").alias("n_outside"),
    ).select(F.lit(by).alias("by_column"), "group_value", "q1", "median", "q3", "low_whisker", "high_whisker", "n_outside")
