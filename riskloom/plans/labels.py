"""Jobs over labelled applicants and the repayment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.encoding import CATEGORICAL_COLUMNS, occupation_level
from riskloom.functions.years import age_band, age_years, employed_years, sentinel_to_null, sentinel_to_zero
from riskloom.models.features import fit_vocabulary
from riskloom.models.weights import class_weights as weights_of
from riskloom.operators import cleaning, labels
from riskloom.plans.common import applications, credit_record, labelled, rate_table

# Applicant columns whose levels get a risk rate.
RATE_COLUMNS = [
    "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE",
]


def risk_rate_by_education(spark: SparkSession, root: str) -> DataFrame:
    """Share of labelled applicants per education level ever 60+ days overdue."""
    return rate_table(labelled(spark, root, ["NAME_EDUCATION_TYPE"]).groupBy("NAME_EDUCATION_TYPE"))


def risk_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Risky share for every level of every categorical applicant column."""
    lab = labelled(spark, root, RATE_COLUMNS)
    cols = [occupation_level(c).alias(c) if c == "OCCUPATION_TYPE" else F.col(c) for c in RATE_COLUMNS]
    longf = lab.select("TARGET", *cols).unpivot(["TARGET"], RATE_COLUMNS, "column_name", "level")
    return rate_table(longf.groupBy("column_name", "level"))


def risk_rate_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Risky share of labelled applicants by ten-year age band."""
    lab = labelled(spark, root, ["DAYS_BIRTH"]).withColumn("age_band", age_band(age_years("DAYS_BIRTH")))
    return rate_table(lab.groupBy("age_band"))


def risk_label(spark: SparkSession, root: str) -> DataFrame:
    """(ID, TARGET) for every ID with repayment history."""
    return labels.risk_label(credit_record(spark, root))


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each ID's statuses in file order."""
    return labels.status_history(credit_record(spark, root, file_order=True))


def applicant_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return labels.applicant_status_summary(credit_record(spark, root))


def delinquency_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return labels.delinquency_rate_by_month(credit_record(spark, root))


def status_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    return labels.status_roll_rates(credit_record(spark, root))


def delinquency_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken spell of 60+ days overdue months, with its depth and whether it ended."""
    return labels.delinquency_episodes(credit_record(spark, root))


def vintage_default_curves(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative defaults of accounts opened in the same month as they age."""
    return labels.vintage_default_curves(credit_record(spark, root))


def repayment_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """What was known about each account in each month, and whether it defaulted within a year."""
    return labels.repayment_snapshots(credit_record(spark, root))


def heavy_history_ids(spark: SparkSession, root: str) -> DataFrame:
    return labels.heavy_history_ids(credit_record(spark, root))


def label_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_join_coverage(applications(spark, root, False), credit_record(spark, root))


def dedup_applications(spark: SparkSession, root: str) -> DataFrame:
    """First application per ID in file order, all 18 columns."""
    return cleaning.dedup_applications(applications(spark, root))


def duplicate_application_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.duplicate_application_report(applications(spark, root))


def derive_years(spark: SparkSession, root: str) -> DataFrame:
    """Age and employment years per applicant with both placeholder treatments."""
    first = cleaning.first_by_key(applications(spark, root), "ID", columns=["DAYS_BIRTH", "DAYS_EMPLOYED"])
    years = employed_years("DAYS_EMPLOYED")
    return first.select(
        "ID",
        age_years("DAYS_BIRTH").alias("AGE_YEARS"),
        years.alias("EMPLOYED_YEARS"),
        sentinel_to_null(years).alias("EMPLOYED_YEARS_PROFILE"),
        sentinel_to_zero(years).alias("EMPLOYED_YEARS_TRAIN"),
    )


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Safe and risky labelled applicants and their shares."""
    counts = labelled(spark, root, []).groupBy("TARGET").agg(F.count("*").alias("n"))
    return counts.select(
        F.col("TARGET").cast("int"), F.col("n").cast("long"),
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
    )


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced and risky-class weights over all labelled applicants."""
    return weights_of(labelled(spark, root, []), "TARGET")


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Level lists of the dummy-encoded columns, fitted on labelled applicants."""
    return fit_vocabulary(labelled(spark, root, CATEGORICAL_COLUMNS))


def stage_counts(spark: SparkSession, root: str, test_share: float = 0.2) -> DataFrame:
    """Rows at each stage from raw files to the training and test sets."""
    apps = applications(spark, root, False)
    raw = apps.agg(F.count("*").alias("n"), F.count_distinct("ID").alias("d"))
    credit = credit_record(spark, root).agg(F.count("*").alias("n"))
    lab = labelled(spark, root, []).agg(F.count("*").alias("n"))
    test = F.ceil(F.col("n") * F.lit(test_share)).cast("long")

    def rows(df, *pairs):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(stage).alias("stage"), n.cast("long").alias("n")) for stage, n in pairs
        ])))

    return rows(raw, ("applications_raw", F.col("n")), ("applications_dedup", F.col("d"))).unionByName(
        rows(credit, ("credit_raw", F.col("n")))).unionByName(
        rows(lab, ("labelled", F.col("n")), ("test", test), ("train", F.col("n") - test)))
