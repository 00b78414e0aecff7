"""Declared column types of the raw applicant and repayment files."""

from __future__ import annotations

from pyspark.sql import types as T

# Applicant file columns in table order, with their declared Spark types.
APPLICATION_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ID", T.LongType()),
    ("CODE_GENDER", T.StringType()),
    ("FLAG_OWN_CAR", T.StringType()),
    ("FLAG_OWN_REALTY", T.StringType()),
    ("CNT_CHILDREN", T.IntegerType()),
    ("AMT_INCOME_TOTAL", T.DoubleType()),
    ("NAME_INCOME_TYPE", T.StringType()),
    ("NAME_EDUCATION_TYPE", T.StringType()),
    ("NAME_FAMILY_STATUS", T.StringType()),
    ("NAME_HOUSING_TYPE", T.StringType()),
    ("DAYS_BIRTH", T.IntegerType()),
    ("DAYS_EMPLOYED", T.IntegerType()),
    ("FLAG_MOBIL", T.IntegerType()),
    ("FLAG_WORK_PHONE", T.IntegerType()),
    ("FLAG_PHONE", T.IntegerType()),
    ("FLAG_EMAIL", T.IntegerType()),
    ("OCCUPATION_TYPE", T.StringType()),
    ("CNT_FAM_MEMBERS", T.DoubleType()),
]

# Repayment file columns; STATUS is text, never a number.
CREDIT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("ID", T.LongType()),
    ("MONTHS_BALANCE", T.IntegerType()),
    ("STATUS", T.StringType()),
]

APPLICATION_NAMES = [name for name, _ in APPLICATION_COLUMNS]
CREDIT_NAMES = [name for name, _ in CREDIT_COLUMNS]


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])
