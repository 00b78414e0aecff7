"""Form rules, standard CSV and summaries on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import profiling

GOOD = {"gender": "F", "age": "40", "own_car": "Y", "own_realty": "N", "children": "0", "family_members": "2", "income": "100.50",
        "income_type": "Working", "education_type": "Higher", "family_status": "Married", "housing_type": "House", "occupation_type": "Unknown",
        "employed_years": "3.5", "work_phone": "N", "phone": "Y", "email": "N"}


def test_a_column_of_nulls_keeps_its_row(spark):
    rows = spark.range(3).select(F.col("id").cast("double").alias("a"), F.lit(None).cast("double").alias("b"))
    assert {r.column_name: r["count"] for r in profiling.describe_numeric(rows, ["a", "b"]).collect()} == {"a": 3, "b": 0}
