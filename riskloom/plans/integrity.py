"""Audits of the approval app's five relational tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import integrity as I
from riskloom.operators.cleaning import first_by_key
from riskloom.operators.links import linked_applicants as links_of
from riskloom.operators.loading import load_table
from riskloom.plans.common import applications, credit_record
from riskloom.session import new_work_dir
from riskloom.sources.tables import ORDER_COL, read_table


def app_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in I.APP_TABLES}


def column_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return I.column_rule_violations(app_tables(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return I.duplicate_keys(app_tables(spark, root))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return I.orphan_references(app_tables(spark, root))


def schema_integrity_report(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Violation counts of every declared rule, written as a Parquet table
    (under the work folder unless ``out_path``) and returned as read back.
    Violations are reported, never raised."""
    out_path = out_path or new_work_dir(spark, "integrity") + "/report"
    I.schema_integrity_report(app_tables(spark, root)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def email_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return I.email_near_duplicates(read_table(spark, root, "app_users"))


def applicant_detail_mismatches(spark: SparkSession, root: str) -> DataFrame:
    first = first_by_key(applications(spark, root), "ID", columns=[r for _, r in I.DETAIL_FIELDS])
    return I.applicant_detail_mismatches(read_table(spark, root, "applicant_details"), first)


def linked_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Applicants linked through accounts or emails, and how many others of their group are risky."""
    return links_of(read_table(spark, root, "applicant_details"), read_table(spark, root, "app_users"), credit_record(spark, root))


def load_app_database(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Load the app's tables so that every declared rule holds; the rows set aside, with their reasons.

    The tables are written as ``<out_path>/<table>.parquet`` and refused rows in
    full below ``<out_path>/quarantine`` (a new work folder unless given).
    """
    out_path = out_path or new_work_dir(spark, "app-database")
    loaded, refused = {}, []
    for name in I.APP_TABLES:
        rows = load_table(name, read_table(spark, root, name, file_order=True), loaded)
        key = next(column for table, column, rule in I.KEYS if (table, rule) == (name, "primary_key"))
        path, aside = f"{out_path}/{name}.parquet", f"{out_path}/quarantine/{name}.parquet"
        rows.where(F.size("reasons") == 0).drop(ORDER_COL, "reasons").write.parquet(path)
        rows.where(F.size("reasons") > 0).drop(ORDER_COL).write.parquet(aside)
        loaded[name] = spark.read.parquet(path)
        refused.append(spark.read.parquet(aside).select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "reasons"))
    return reduce(DataFrame.unionByName, refused)
