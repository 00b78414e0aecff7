"""A lasting registry of trained models.

Stored decisions refer to models by id, so an id is never given out twice, even
if a run fails halfway or two runs overlap.  A run therefore claims its ids first,
by creating a file for each that nobody else can create again, and adds its rows
afterwards.  Ids of a failed run stay unused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_SCHEMA = "model_id long, model_name string, algorithm_type string, accuracy double, model_file string"


def start_registry(models: DataFrame, registry: str) -> None:
    """A new registry that holds ``models``."""
    columns = [c.split()[0] for c in MODEL_SCHEMA.split(", ")]
    models.select(*columns).write.parquet(f"{registry}/models")


def read_registry(spark: SparkSession, registry: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(f"{registry}/models")


def claim_ids(spark: SparkSession, registry: str, n: int) -> list[int]:
    """``n`` ids above all that were ever stored or claimed."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = files.Path(f"{registry}/claimed")
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(folder)
    last = max([read_registry(spark, registry).agg(F.max("model_id")).first()[0] or 0,
                *(int(f.getPath().getName()) for f in system.listStatus(folder))])
    claimed: list[int] = []
    while len(claimed) < n:
        last += 1
        if system.createNewFile(files.Path(folder, str(last))):
            claimed.append(last)
    return claimed


def register(spark: SparkSession, registry: str, models: Sequence[tuple[str, str, float | None, str | None]]) -> list[int]:
    """Append (name, algorithm, accuracy, file) rows of one training run and return their new ids, in order."""
    ids = claim_ids(spark, registry, len(models))
    rows = spark.createDataFrame([(i, *model) for i, model in zip(ids, models)], MODEL_SCHEMA)
    rows.coalesce(1).write.mode("append").parquet(f"{registry}/models")
    return ids
