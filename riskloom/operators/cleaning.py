"""Deduplication of the applicant file.

"First" means file order (see ``sources.tables``).  Every helper here groups by
key with ``min(struct(order, ...))``: a hash or sort aggregate with a map-side
partial step, so a key that holds a large share of the rows is collapsed in
each task before the shuffle instead of landing whole in one task (a window
partitioned by key would do the latter).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.sources.tables import ORDER_COL


def first_by_key(df: DataFrame, key: str | Sequence[str], order: str = ORDER_COL,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``order`` (ties cannot happen
    when ``order`` is unique).  Returns ``key`` and ``columns`` (default: all
    columns but ``order``) in their original order."""
    keys = [key] if isinstance(key, str) else list(key)
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c != order]
    columns = [c for c in columns if c not in keys]
    packed = F.struct(F.col(order).alias("_o"), *[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    wanted = [c for c in df.columns if c in keys or c in columns]
    return picked.select(*[F.col(c) if c in keys else F.col(f"_first.`{c}`").alias(c) for c in wanted])


def dedup_applications(apps: DataFrame, key: str = "ID", order: str = ORDER_COL) -> DataFrame:
    """One application per ID: the first in file order.  Exact repeats and
    later versions of the same ID are dropped; partitioning does not matter."""
    return first_by_key(apps, key, order)


def dedup_rows(df: DataFrame, order: str = ORDER_COL) -> DataFrame:
    """Remove exact duplicate rows, keeping the first copy's order value."""
    data_cols = [c for c in df.columns if c != order]
    return df.groupBy(*data_cols).agg(F.min(order).alias(order))


def dedup_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop redelivered identical copies sharing ``key`` (any copy may stay)."""
    return df.dropDuplicates([key])


def duplicate_application_report(apps: DataFrame, key: str = "ID", order: str = ORDER_COL,
                                  value: str = "AMT_INCOME_TOTAL") -> DataFrame:
    """IDs with two or more rows: rows, distinct versions, exact copies and the
    first row's income.  Versions group all data columns (nulls equal)."""
    data_cols = [c for c in apps.columns if c != order]
    versions = apps.groupBy(*data_cols).agg(
        F.count("*").alias("_n"), F.min(order).alias("_first_order")
    )
    per_id = versions.groupBy(key).agg(
        F.sum("_n").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min(F.struct(F.col("_first_order"), F.col(value))).alias("_first"),
    )
    return per_id.where(F.col("n_rows") >= 2).select(
        F.col(key),
        F.col("n_rows").cast("long"),
        F.col("n_versions").cast("long"),
        (F.col("n_rows") - F.col("n_versions")).cast("long").alias("exact_copies"),
        F.col(f"_first.{value}").alias("first_income"),
    )


def fill_missing(df: DataFrame, col: str, value) -> DataFrame:
    return df.fillna({col: value})


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when the values differ, a null differing from a value and two nulls agreeing."""
    return ~a.eqNullSafe(b)
