"""Class weights of the weighted models.

Balanced: every row of class c weighs n / (2 n_c), so both classes weigh n / 2
in total.  Risky-class weight: risky rows weigh n_safe / n_risky, safe rows 1.
Computed from the per-class counts and attached with a broadcast of that
two-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_weights(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """(label, n, balanced_weight, positive_weight) per class present."""
    counts = df.groupBy(label).agg(F.count("*").alias("n"))
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)
    n_safe = F.sum(F.when(F.col(label) == 0, F.col("n"))).over(everything)
    n_risky = F.sum(F.when(F.col(label) == 1, F.col("n"))).over(everything)
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("n").cast("long"),
        (total / (2 * F.col("n"))).alias("balanced_weight"),
        F.when(F.col(label) == 1, n_safe / n_risky).otherwise(F.lit(1.0)).alias("positive_weight"),
    )


def with_weight(df: DataFrame, weights: DataFrame, kind: str, label: str = "TARGET", out: str = "weight") -> DataFrame:
    """Attach ``balanced_weight`` or ``positive_weight`` as column ``out``."""
    w = weights.select(F.col(label), F.col(kind).alias(out))
    return df.join(F.broadcast(w), label)
