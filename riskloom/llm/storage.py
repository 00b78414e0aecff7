"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import checkpoint_root


def new_path(spark: SparkSession, label: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{checkpoint_root(spark)}/riskloom/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    The copy cuts the lineage, fixes values that a recomputation could change
    (partition numbers, running offsets) and outlives any lost executor.
    """
    path = new_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
