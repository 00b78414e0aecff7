"""Fixed-size summaries: distinct counts and quantiles within a stated error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("distinct_estimate")).select(
        F.lit(name).alias("table_name"), "distinct_estimate"
    )


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row per probability with a value whose rank error is at most
    1 / ``accuracy``; estimates never decrease with p."""
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy).alias("_q"))
    entries = F.array(*[F.struct(F.lit(p).alias("p"), F.col("_q")[i].alias("estimate")) for i, p in enumerate(probs)])
    return q.select(F.inline(entries))
