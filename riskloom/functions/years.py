"""Day counts to years.

A year is 365 days.  Age negates first and then floors, so -364 days is age 0
and +1 day is age -1.  Employment years is a plain division; a positive
DAYS_EMPLOYED placeholder (not employed) turns negative and is treated two ways:
profiling makes it missing, training makes it zero.  Nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365


def age_years(days: Column | str) -> Column:
    days = F.col(days) if isinstance(days, str) else days
    return F.floor(-days.cast("double") / DAYS_PER_YEAR).cast("int")


def employed_years(days: Column | str) -> Column:
    days = F.col(days) if isinstance(days, str) else days
    return -days.cast("double") / DAYS_PER_YEAR


def sentinel_to_null(years: Column) -> Column:
    """Profiling treatment: a negative tenure becomes missing."""
    return F.when(years >= 0, years)


def sentinel_to_zero(years: Column) -> Column:
    """Training treatment: a negative tenure becomes 0.0; null stays null."""
    return F.when(years < 0, F.lit(0.0)).otherwise(years)


def age_band(age: Column, width: int = 10) -> Column:
    return (F.floor(age / width) * width).cast("int")
