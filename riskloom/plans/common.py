"""Table loading shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.labels import labelled_applicants
from riskloom.sources.tables import read_table


def applications(spark: SparkSession, root: str, file_order: bool = True) -> DataFrame:
    return read_table(spark, root, "application_record", file_order)


def credit_record(spark: SparkSession, root: str, file_order: bool = False) -> DataFrame:
    return read_table(spark, root, "credit_record", file_order)


def labelled(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """First application per ID joined with its risk label.

    ``columns``: the applicant columns the job needs (default: all); the scan
    then reads only those.
    """
    return labelled_applicants(applications(spark, root), credit_record(spark, root), columns=columns)


def rate_table(grouped: DataFrame) -> DataFrame:
    """applicants, risky and risky_rate from ``count``/``sum(TARGET)`` groups."""
    return grouped.agg(
        F.count("*").cast("long").alias("applicants"),
        F.sum("TARGET").cast("long").alias("risky"),
    ).withColumn("risky_rate", F.col("risky") / F.col("applicants"))
