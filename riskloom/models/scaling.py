"""Standardisation with training-row statistics.

Centre by the mean and divide by the population standard deviation; a
constant column (min == max) gets scale 1.  MLlib's StandardScaler uses the
sample deviation and does not centre by default, so the statistics come from
one aggregate and the transform is a plain projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scaler_stats(df: DataFrame, features: Sequence[str], positions: Sequence[int] | None = None) -> DataFrame:
    """(feature, position, mean, scale) from one aggregate over ``df``.

    The values of a row are aggregated one below the other, by the number of their
    feature.  An aggregate with columns of its own for each of many features becomes
    code too long to be compiled well, which made it many times slower.
    """
    feats = list(features)
    positions = list(positions) if positions is not None else list(range(1, len(feats) + 1))
    values = F.array(*[F.col(f"`{c}`").cast("double") for c in feats])
    found = df.select(F.posexplode(values).alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("s"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    # Every feature has its row, even if ``df`` has none.
    listed = df.sparkSession.range(0, len(feats), 1, 1).select(
        F.col("id").cast("int").alias("i"), F.get(F.lit(feats), F.col("id").cast("int")).alias("feature"),
        F.get(F.lit(positions), F.col("id").cast("int")).cast("int").alias("position"))
    scale = F.when((F.col("lo") == F.col("hi")) | (F.col("s") == 0), F.lit(1.0)).otherwise(F.col("s"))
    return listed.join(F.broadcast(found), "i", "left").select("feature", "position", "mean", scale.alias("scale"))


def collect_stats(stats: DataFrame) -> list[tuple[str, float, float]]:
    """(feature, mean, scale) in position order: one small row per feature."""
    rows = stats.orderBy("position").collect()
    return [(r["feature"], float(r["mean"]) if r["mean"] is not None else 0.0,
             float(r["scale"]) if r["scale"] is not None else 1.0) for r in rows]


def scaled_name(i: int) -> str:
    return f"_f{i}"


def scaling_sql(stats: Sequence[tuple[str, float, float]]) -> str:
    """A SQLTransformer statement adding ``_f<i>`` = (feature - mean) / scale."""
    parts = [f"(CAST(`{name}` AS DOUBLE) - ({mean!r})) / ({scale!r}) AS `{scaled_name(i)}`"
             for i, (name, mean, scale) in enumerate(stats)]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"
