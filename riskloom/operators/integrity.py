"""Checks of the approval app's declared relational rules.

The app's database declares NOT NULL columns, maximum text lengths, primary
keys, unique columns and foreign keys.  Each rule becomes an aggregate over the
stored table: violations are counted and listed, never raised.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# NOT NULL columns per table (primary keys excluded: they are checked as keys).
NOT_NULL: list[tuple[str, str]] = [
    ("app_users", "name"), ("app_users", "email"), ("app_users", "password_hash"), ("app_users", "role"),
    ("applicant_details", "user_id"),
    ("credit_history", "applicant_id"),
    ("ml_model", "model_name"), ("ml_model", "algorithm_type"),
    ("approval_prediction", "applicant_id"), ("approval_prediction", "model_id"),
    ("approval_prediction", "approval_result"),
]

# VARCHAR(n) limits per (table, column).
MAX_LENGTH: list[tuple[str, str, int]] = [
    ("app_users", "name", 100), ("app_users", "email", 150), ("app_users", "password_hash", 255),
    ("app_users", "role", 50),
    ("applicant_details", "income_type", 50), ("applicant_details", "education_type", 50),
    ("applicant_details", "family_status", 50), ("applicant_details", "housing_type", 50),
    ("credit_history", "payment_status", 5), ("credit_history", "overdue_status", 50),
    ("ml_model", "model_name", 100), ("ml_model", "algorithm_type", 50), ("ml_model", "model_file", 255),
    ("approval_prediction", "approval_result", 20), ("approval_prediction", "risk_category", 20),
]

# Primary keys and unique columns: (table, column, rule).
KEYS: list[tuple[str, str, str]] = [
    ("app_users", "user_id", "primary_key"),
    ("applicant_details", "applicant_id", "primary_key"),
    ("credit_history", "history_id", "primary_key"),
    ("ml_model", "model_id", "primary_key"),
    ("approval_prediction", "prediction_id", "primary_key"),
    ("app_users", "email", "unique"),
    ("approval_prediction", "applicant_id", "unique"),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("applicant_details", "user_id", "app_users", "user_id"),
    ("credit_history", "applicant_id", "applicant_details", "applicant_id"),
    ("approval_prediction", "applicant_id", "applicant_details", "applicant_id"),
    ("approval_prediction", "model_id", "ml_model", "model_id"),
]

APP_TABLES = ["app_users", "applicant_details", "credit_history", "ml_model", "approval_prediction"]


def _as_text(col: str, dtype: str) -> F.Column:
    """Key values as text; integers in plain decimal."""
    return F.col(col).cast("string")


def column_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per NOT NULL and max-length rule with its violation count.

    Each table is read once: all its rules are ``count_if`` columns of a single
    aggregate.  Lengths are counted in characters (code points); nulls pass.
    """
    parts = []
    for table in APP_TABLES:
        rules = [(c, "not_null", None) for t, c in NOT_NULL if t == table]
        rules += [(c, "max_length", n) for t, c, n in MAX_LENGTH if t == table]
        if not rules:
            continue
        exprs = []
        for i, (col, rule, limit) in enumerate(rules):
            cond = F.col(col).isNull() if rule == "not_null" else F.char_length(F.col(col)) > limit
            exprs.append(F.count_if(cond).alias(f"v{i}"))
        counts = tables[table].agg(*exprs)
        entries = F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                     F.lit(limit).cast("int").alias("max_chars"), F.col(f"v{i}").cast("long").alias("n_violations"))
            for i, (col, rule, limit) in enumerate(rules)
        ])
        parts.append(counts.select(F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values that occur in more than one row of a primary-key or unique column."""
    parts = []
    for table, col, rule in KEYS:
        df = tables[table]
        dtype = dict(df.dtypes)[col]
        counts = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n_rows"))
                  .where(F.col("n_rows") > 1))
        parts.append(counts.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
            _as_text(col, dtype).alias("value"), F.col("n_rows").cast("long"),
            (F.col("n_rows") - 1).cast("long").alias("extra_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-null child values with no equal parent value, per foreign key.

    The child side is aggregated to (value, rows) first and the parent side to
    its distinct keys, so the anti join moves one row per distinct value.
    """
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        values = (tables[child].where(F.col(ccol).isNotNull())
                  .groupBy(F.col(ccol).alias("value")).agg(F.count("*").alias("n_rows")))
        keys = tables[parent].where(F.col(pcol).isNotNull()).select(F.col(pcol).alias("value")).distinct()
        parts.append(values.join(keys, "value", "left_anti").select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.col("value").cast("long"), F.col("n_rows").cast("long"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_rules(spark: SparkSession) -> DataFrame:
    """Every declared rule as (table_name, column_name, rule): a fixed list."""
    rows = [(t, c, "not_null") for t, c in NOT_NULL]
    rows += [(t, c, "max_length") for t, c, _ in MAX_LENGTH]
    rows += [(t, c, r) for t, c, r in KEYS]
    rows += [(t, c, "foreign_key") for t, c, _, _ in FOREIGN_KEYS]
    return spark.createDataFrame(rows, "table_name string, column_name string, rule string")


def schema_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation count of every declared rule, zeros included.

    Keys count rows beyond the first per repeated value; foreign keys count
    child rows whose value has no parent."""
    spark = next(iter(tables.values())).sparkSession
    columns = column_rule_violations(tables).select("table_name", "column_name", "rule", "n_violations")
    keys = duplicate_keys(tables).groupBy("table_name", "column_name", "rule").agg(
        F.sum("extra_rows").alias("n_violations"))
    fks = orphan_references(tables).groupBy(
        F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name")
    ).agg(F.sum("n_rows").alias("n_violations")).withColumn("rule", F.lit("foreign_key"))
    found = columns.unionByName(keys).unionByName(fks)
    return declared_rules(spark).join(found, ["table_name", "column_name", "rule"], "left").select(
        "table_name", "column_name", "rule",
        F.coalesce(F.col("n_violations"), F.lit(0)).cast("long").alias("n_violations"),
    )


def email_norm(email: str) -> Column:
    """An email in lower case, without Unicode white space at both ends."""
    return F.lower(F.regexp_replace(F.col(email), r"(?U)^\s+|\s+$", ""))


def email_near_duplicates(users: DataFrame) -> DataFrame:
    """Accounts whose emails differ only by case or surrounding white space."""
    grouped = users.where(F.col("email").isNotNull()).groupBy(email_norm("email").alias("email_norm")).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.array_sort(F.collect_set("user_id")).alias("user_ids"),
        F.count_distinct("email").alias("n_spellings"),
    )
    return grouped.where(F.col("n_users") >= 2).select(
        "email_norm", F.col("n_users").cast("long"), "user_ids", F.col("n_spellings").cast("long")
    )


# Field pairs compared between the app's applicant table and the raw file.
DETAIL_FIELDS = [
    ("income_type", "NAME_INCOME_TYPE"),
    ("education_type", "NAME_EDUCATION_TYPE"),
    ("family_status", "NAME_FAMILY_STATUS"),
    ("housing_type", "NAME_HOUSING_TYPE"),
    ("employment_days", "DAYS_EMPLOYED"),
]


def applicant_detail_mismatches(details: DataFrame, first_applications: DataFrame) -> DataFrame:
    """Fields of the app's applicant rows that disagree with the raw file's
    first row for the same ID (null differs from a value, two nulls agree)."""
    # Repeated detail rows collapse to their distinct versions before the join.
    versions = details.select("applicant_id", *[d for d, _ in DETAIL_FIELDS]).distinct()
    joined = versions.join(
        first_applications.select(F.col("ID").alias("applicant_id"), *[r for _, r in DETAIL_FIELDS]),
        "applicant_id",
    )
    entries = F.array(*[
        F.struct(F.lit(d).alias("field"), F.col(d).cast("string").alias("detail_value"),
                 F.col(r).cast("string").alias("record_value"))
        for d, r in DETAIL_FIELDS
    ])
    return (
        joined.select("applicant_id", F.inline(entries))
        .where(~F.col("detail_value").eqNullSafe(F.col("record_value")))
        .select(F.col("applicant_id").cast("long"), "field", "detail_value", "record_value")
        .distinct()
    )
