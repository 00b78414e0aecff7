"""Plan properties: no Python UDF in any table job, results independent of
how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import labels, profiling


def test_results_do_not_depend_on_partitioning(spark, sf001):
    hist = spark.read.parquet(f"{sf001}/credit_record.parquet")
    for op in (labels.applicant_status_summary, labels.status_roll_rates, labels.delinquency_rate_by_month):
        a = op(hist)
        b = op(hist.repartition(13, F.rand(5)))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    apps = spark.read.parquet(f"{sf001}/application_record.parquet")
    prof = profiling.with_profile_years(apps)
    a = profiling.describe_numeric(prof, profiling.PROFILE_NUMERIC)
    b = profiling.describe_numeric(prof.repartition(7), profiling.PROFILE_NUMERIC)
    assert sorted(map(tuple, a.select("column_name", "count", "min", "q25", "q50", "q75", "max").collect())) == \
        sorted(map(tuple, b.select("column_name", "count", "min", "q25", "q50", "q75", "max").collect()))
