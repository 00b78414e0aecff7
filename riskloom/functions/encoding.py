"""Encodings of the applicant's text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Categorical applicant columns that become dummy columns, in feature order.
CATEGORICAL_COLUMNS = [
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE",
    "OCCUPATION_TYPE",
]

# Level that stands for a missing occupation.
UNKNOWN_OCCUPATION = "Unknown"

# Two-valued text columns and the (one, zero) codes used in training.
BINARY_CODES = {
    "CODE_GENDER": ("M", "F"),
    "FLAG_OWN_CAR": ("Y", "N"),
    "FLAG_OWN_REALTY": ("Y", "N"),
}


def binary_encode(col: Column | str, one: str, zero: str) -> Column:
    """``one`` -> 1, ``zero`` -> 0, anything else (other case, null) -> null."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == one, 1).when(col == zero, 0)


def flag_from_text(col: Column | str, one: str = "Y") -> Column:
    """Scoring-form flag: 1 on exactly ``one``, else 0."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == one, 1).otherwise(0)


def occupation_level(col: Column | str = "OCCUPATION_TYPE") -> Column:
    """A missing occupation is read as the level ``Unknown``."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col, F.lit(UNKNOWN_OCCUPATION))


def dummy_name(column: str, level: str) -> str:
    return f"{column}_{level}"
