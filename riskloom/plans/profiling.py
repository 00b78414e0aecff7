"""Profiles of the raw applicant and repayment files (before deduplication)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import profiling as P
from riskloom.operators.sketches import approx_distinct, approx_quantiles
from riskloom.plans.common import applications, credit_record
from riskloom.sources.tables import ORDER_COL, read_table

# Income percentiles reported by the approximate quantile job.
INCOME_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

# Histogram bins per profiled column.
HISTOGRAM_BINS = {"AMT_INCOME_TOTAL": 50, "AGE_YEARS": 40}


def _profiled(spark: SparkSession, root: str) -> DataFrame:
    return P.with_profile_years(applications(spark, root, False))


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    return P.table_shape(applications(spark, root, False), "application_record").unionByName(
        P.table_shape(credit_record(spark, root), "credit_record"))


def preview_applications(spark: SparkSession, root: str) -> DataFrame:
    """The first five rows of the applicant file, numbered in file order."""
    first = P.preview(read_table(spark, root, "application_record", file_order=True), ORDER_COL)
    position = F.row_number().over(Window.orderBy(ORDER_COL)).cast("int")  # over five rows
    return first.select(position.alias("position"), *[c for c in first.columns if c != ORDER_COL])


def schema_info(spark: SparkSession, root: str) -> DataFrame:
    return P.schema_info(applications(spark, root, False))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.null_counts(_profiled(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of the four applicant categories and the payment status."""
    apps = P.value_counts(applications(spark, root, False), P.APPLICATION_FREQUENCY_COLUMNS)
    status = P.value_counts(credit_record(spark, root), ["STATUS"])
    return P.rank_frequencies(apps.unionByName(status))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.category_counts(applications(spark, root), P.BAR_CHART_COLUMNS, "_row_order")


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return P.describe_numeric(_profiled(spark, root), P.PROFILE_NUMERIC)


def value_histograms(spark: SparkSession, root: str) -> DataFrame:
    prof = _profiled(spark, root)
    parts = [P.histogram(prof, c, bins) for c, bins in HISTOGRAM_BINS.items()]
    return parts[0].unionByName(parts[1])


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return P.correlation_matrix(_profiled(spark, root), P.PROFILE_NUMERIC)


def income_box_stats(spark: SparkSession, root: str) -> DataFrame:
    apps = applications(spark, root, False)
    return P.box_stats(apps, "AMT_INCOME_TOTAL", "NAME_EDUCATION_TYPE").unionByName(
        P.box_stats(apps, "AMT_INCOME_TOTAL", "CODE_GENDER"))


def approx_distinct_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct applicant IDs of each applicant-keyed table."""
    sources = [
        ("application_record", "ID"), ("credit_record", "ID"), ("score_requests", "applicant_id"),
        ("approval_prediction", "applicant_id"), ("applicant_details", "applicant_id"),
    ]
    parts = [approx_distinct(read_table(spark, root, t), c, t) for t, c in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_income_quantiles(spark: SparkSession, root: str) -> DataFrame:
    q = approx_quantiles(applications(spark, root, False), "AMT_INCOME_TOTAL", INCOME_PERCENTILES)
    return q.select("p", F.col("estimate").alias("income_estimate"))


def profile_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every profile of the raw files as one long table.

    (section, column_name, item, value, n): shapes, non-null counts, null
    counts, summary statistics, value frequencies, bar-chart counts, histogram
    bins, correlations and box-plot numbers.  ``item`` names the statistic,
    level or bin; numbers are doubles in ``value`` and counts in ``n``.
    """
    def rows(df, section, column, item, value=None, n=None):
        return df.select(
            F.lit(section).alias("section"), F.col(column).cast("string").alias("column_name")
            if column in df.columns else F.lit(column).alias("column_name"),
            item.cast("string").alias("item"),
            (value if value is not None else F.lit(None)).cast("double").alias("value"),
            (n if n is not None else F.lit(None)).cast("long").alias("n"),
        )

    def spread(df, sections, column, item, n):
        """One row for each statistic (column) of a row; ``sections`` gives its section and item."""
        stats = F.array(*[F.struct(F.lit(s).alias("section"), (F.lit(i) if i else item).alias("item"), F.col(c).alias("value")) for c, (s, i) in sections.items()])
        return df.select(F.col(column).alias("column_name"), n.alias("n"), F.inline(stats)).select(
            "section", "column_name", "item", "value", "n")

    parts = [
        rows(table_shapes(spark, root), "shape", "table_name", F.lit("rows"), n=F.col("n_rows")),
        rows(table_shapes(spark, root), "shape", "table_name", F.lit("columns"), n=F.col("n_cols")),
        rows(schema_info(spark, root), "schema", "column_name", F.col("data_type"), n=F.col("non_null")),
        rows(null_counts(spark, root), "nulls", "column_name", F.lit("n_null"), n=F.col("n_null")),
    ]
    summaries = {stat: ("summary", stat) for stat in ["mean", "std", "min", "q25", "q50", "q75", "max"]}
    boxes = {stat: (f"box_{stat}", None) for stat in ["q1", "median", "q3", "low_whisker", "high_whisker"]}
    parts += [
        spread(describe_numeric(spark, root), summaries, "column_name", F.col("column_name"), F.col("count")),
        spread(income_box_stats(spark, root), boxes, "by_column", F.col("group_value"), F.col("n_outside")),
        rows(value_counts(spark, root), "frequency", "column_name", F.col("value"), value=F.col("rank"), n=F.col("n")),
        rows(category_counts(spark, root), "bar_chart", "column_name", F.col("value"), value=F.col("position"), n=F.col("n")),
        rows(value_histograms(spark, root), "histogram", "column_name", F.col("bin"), value=F.col("lo"), n=F.col("n")),
        rows(correlation_matrix(spark, root), "correlation", "x", F.col("y"), value=F.col("r")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
