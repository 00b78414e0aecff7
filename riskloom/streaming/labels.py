"""Incremental risk labels from the repayment feed.

Each micro-batch is reduced to one (ID, TARGET) row per ID and merged into the
stored label table by ID with ``max``: a label once 1 stays 1, and replaying a
batch changes nothing.  The store is written as versions ``v=<batch id>``;
a batch merges into the latest version before it, so a retried batch rewrites
the same version.  Readers take the latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.labels import risk_label
from riskloom.streaming.sinks import list_folders, run_available

LABEL_SCHEMA = "ID long, TARGET int"


def read_labels(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """The latest stored label version (before batch ``before`` if given)."""
    versions = sorted(int(n[2:]) for n in list_folders(spark, store) if n.startswith("v="))
    if before is not None:
        versions = [v for v in versions if v < before]
    if not versions:
        return spark.createDataFrame([], LABEL_SCHEMA)
    return spark.read.parquet(f"{store}/v={versions[-1]}")


def merge_labels(current: DataFrame, updates: DataFrame) -> DataFrame:
    return current.unionByName(updates).groupBy("ID").agg(F.max("TARGET").cast("int").alias("TARGET"))


def run_label_stream(stream: DataFrame, store: str, checkpoint: str) -> None:
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        updates = risk_label(batch.where(F.col("ID").isNotNull()))
        merged = merge_labels(read_labels(spark, store, before=batch_id), updates)
        merged.write.mode("overwrite").parquet(f"{store}/v={batch_id}")

    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
         .trigger(availableNow=True).start())
    run_available(q)
