"""Exact ranks and order statistics without a single-task window.

A window partitioned by a low-cardinality key (a class label, one huge
load-test run) sends that whole group to one task.  Instead rows get a *bucket*
that never decreases along the sort order (a hash prefix, a time slice, a value
slice).  Counting rows per bucket is a small partial aggregate; running offsets
over those counts are computed on that small table; only rows inside one bucket
are then ordered together.  The result equals a plain ``row_number`` window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import stored


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def hash_bucket(h: Column, bits: int = 16) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash: non-decreasing in ``h``."""
    return F.shiftright(h, 64 - bits)


def rank_in_order(df: DataFrame, order_by: Sequence[str | Column], bucket: Column,
                  partition_by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based row number of each row within
    ``partition_by`` when sorted by ``order_by``.

    ``bucket`` must not decrease along ``order_by`` inside each partition
    group, and ``order_by`` should make rows unique for a deterministic result.
    """
    parts = list(partition_by)
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(*parts, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*parts, "_bucket").orderBy(*_cols(order_by))
    numbered = keyed.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(offsets, [*parts, "_bucket"])
        .withColumn(rank_col, (F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_bucket", "_offset", "_rn")
    )


def number_stored(table: DataFrame, col: str) -> DataFrame:
    """``table``, read from Parquet files, with ``col``: its rows numbered from 1 by file and position.

    Only the row counts of the files are added up; no row is moved.
    """
    rows = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_position"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.count("*").alias("_n")).select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return rows.join(F.broadcast(files), "_file").select(*table.columns, (F.col("_offset") + F.col("_position") + 1).alias(col))


def value_at_position(values: DataFrame, group_by: Sequence[str], value_col: str,
                      positions: DataFrame, bucket: Column, out_col: str = "value") -> DataFrame:
    """The ``value_col`` at 0-based position ``_pos`` of each group's ascending
    order, for groups listed in ``positions`` (``group_by`` + ``_pos``).

    Equal values are first collapsed to (value, count), so repeated values
    never pile up; then only the distinct values of the one bucket holding the
    wanted position are ordered, and a running count finds the value.
    ``bucket`` is an expression of ``_v`` that never decreases with it.
    """
    groups = list(group_by)
    distinct = (values.select(*groups, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
                .groupBy(*groups, "_v").agg(F.count("*").alias("_c"))
                .withColumn("_bucket", bucket))
    counts = distinct.groupBy(*groups, "_bucket").agg(F.sum("_c").alias("_n"))
    upto = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    spans = counts.withColumn("_end", F.sum("_n").over(upto)).withColumn("_start", F.col("_end") - F.col("_n"))
    targets = (
        spans.join(positions, groups)
        .where((F.col("_pos") >= F.col("_start")) & (F.col("_pos") < F.col("_end")))
        .select(*groups, "_bucket", (F.col("_pos") - F.col("_start")).alias("_local"))
    )
    inside = distinct.join(targets, [*groups, "_bucket"])
    running = Window.partitionBy(*groups, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_upto", F.sum("_c").over(running))
    hit = (F.col("_upto") - F.col("_c") <= F.col("_local")) & (F.col("_local") < F.col("_upto"))
    return ranked.where(hit).select(*groups, F.col("_v").alias(out_col))


def value_bucket(value: Column, steps: int = 64) -> Column:
    """A bucket of numbers that never decreases with them, narrow for small ones and wide for large ones."""
    return F.floor(steps * F.signum(value) * F.log1p(F.abs(value)))


def running_sums(df: DataFrame, columns: Sequence[str], order_by: str, bucket: Column, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its sum up to and including the row.

    Rows with equal ``order_by`` inside a partition group must be one row already;
    ``bucket`` must not decrease along it.
    """
    parts = list(partition_by)
    keyed = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = keyed.groupBy(*parts, "_bucket").agg(*[F.sum(c).alias(c) for c in columns])
    offsets = totals.select(*parts, "_bucket", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in columns])
    within = Window.partitionBy(*parts, "_bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    summed = keyed.select(*[F.sum(c).over(within).alias(c) if c in columns else F.col(c) for c in keyed.columns])
    return summed.join(offsets, [*parts, "_bucket"]).select(
        *[(F.col(c) + F.col(f"_before_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns])


def exact_quantiles(counts: DataFrame, group_by: str, probabilities: Sequence[float], at_once: int = 100_000) -> DataFrame:
    """``group_by`` and ``quantiles``: exact quantiles with linear interpolation for each group.

    ``counts`` has ``group_by``, a finite double ``v`` and ``f``, how often it
    occurs, with one row for each value; it should be a stored table.  Every
    wanted rank starts with the whole range of its group.  While a range holds
    more than ``at_once`` values, it is cut into slices, their rows are counted and
    the slice with the rank becomes its new range, for all ranks at once.  Only
    the last few values are sorted.
    """
    spans = counts.groupBy(group_by).agg(F.sum("f").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("values"))
    exact = [(F.col("n") - 1) * F.lit(p) for p in probabilities]
    ranks = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(r), F.ceil(r)) for r in exact])))
    wanted = stored(spans.select(group_by, F.explode(ranks).alias("rank"), "lo", "hi", F.lit(0).cast("long").alias("below"), "values"), "ranks")

    def inside(ranges: DataFrame) -> DataFrame:
        return counts.join(ranges.drop("values"), group_by).where(F.col("v").between(F.col("lo"), F.col("hi")))

    while (wanted.agg(F.max("values")).first()[0] or 0) > at_once:
        part = F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * 1024)
        parts = inside(wanted).groupBy(group_by, "rank", "below", F.when(F.col("hi") > F.col("lo"), part).otherwise(0).alias("part")).agg(
            F.sum("f").alias("f"), F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("values"))
        upto = F.col("below") + F.sum("f").over(Window.partitionBy(group_by, "rank").orderBy("part"))
        found = parts.withColumn("upto", upto).where((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("f") <= F.col("rank")))
        wanted = stored(found.select(group_by, "rank", "lo", "hi", (F.col("upto") - F.col("f")).alias("below"), "values"), "ranks")

    upto = F.col("below") + F.sum("f").over(Window.partitionBy(group_by, "rank").orderBy("v"))
    hits = inside(wanted).withColumn("upto", upto).where((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("f") <= F.col("rank")))
    values = hits.groupBy(group_by).agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))
    between = [F.col("at")[F.floor(r)] + (F.col("at")[F.ceil(r)] - F.col("at")[F.floor(r)]) * (r - F.floor(r)) for r in exact]
    return spans.join(values, group_by).select(group_by, F.array(*between).alias("quantiles"))
