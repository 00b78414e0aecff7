"""Edge cases of the column-level rules, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.functions.encoding import binary_encode, flag_from_text
from riskloom.functions.status import code_of_severity, is_risky, severity
from riskloom.functions.years import age_years, employed_years, sentinel_to_null, sentinel_to_zero


def column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_age_negates_before_flooring(spark):
    df = column(spark, [-364, -365, -12775, 1, None], "int")
    assert [r[0] for r in df.select(age_years("x")).collect()] == [0, 1, 35, -1, None]


def test_employed_years_and_placeholder_treatments(spark):
    df = column(spark, [-730, 0, 365, None], "int").select(employed_years("x").alias("y"))
    rows = df.select("y", sentinel_to_null(F.col("y")), sentinel_to_zero(F.col("y"))).collect()
    assert [tuple(r) for r in rows] == [(2.0, 2.0, 2.0), (0.0, 0.0, 0.0), (-1.0, None, 0.0), (None, None, None)]


def test_binary_encode_is_exact(spark):
    df = column(spark, ["Y", "N", "y", None], "string")
    assert [r[0] for r in df.select(binary_encode("x", "Y", "N")).collect()] == [1, 0, None, None]


def test_request_flags_default_to_zero(spark):
    df = column(spark, ["Y", "N", "y", None], "string")
    assert [r[0] for r in df.select(flag_from_text("x")).collect()] == [1, 0, 0, 0]


def test_risky_codes_compare_exactly(spark):
    df = column(spark, ["2", "5", " 2", "2 ", "c", None, "0", "X"], "string")
    assert [r[0] for r in df.select(is_risky("x")).collect()] == [1, 1, 0, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("code", ["5", "4", "3", "2", "1", "0", "C", "X"])
def test_severity_round_trips(spark, code):
    df = column(spark, [code], "string")
    assert df.select(code_of_severity(severity("x"))).first()[0] == code


def test_unknown_codes_have_no_severity(spark):
    df = column(spark, ["Z", "c", None], "string")
    assert [r[0] for r in df.select(severity("x")).collect()] == [None, None, None]
