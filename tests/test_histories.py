"""Episodes, vintages, drift, quartiles and alerts on rows made up for the tests."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import labels as L
from riskloom.operators.drift import LEVEL_FIELDS, NUMBER_FIELDS, input_drift
from riskloom.operators.ranking import exact_quantiles, running_sums, value_bucket

HISTORY = "ID long, MONTHS_BALANCE int, STATUS string"


def test_episodes_end_with_a_gap_or_a_better_month(spark):
    rows = [(1, m, s) for m, s in zip(range(-4, 1), ["2", "3", "C", "2", "2"])] + [(1, -4, "2"), (1, -3, "5 "), (2, 0, "5"), (2, -2, "2"), (2, -2, "4"), (3, 0, None)]
    got = L.delinquency_episodes(spark.createDataFrame(rows, HISTORY)).collect()
    assert sorted(map(tuple, got)) == [(1, -4, -3, 2, "3", True), (1, -1, 0, 2, "2", False), (2, -2, -2, 1, "4", True), (2, 0, 0, 1, "5", False)]


def test_episode_months_add_up_to_the_summary(spark, sf001):
    history = spark.read.parquet(f"{sf001}/credit_record.parquet")
    summed = L.delinquency_episodes(history).groupBy("ID").agg(F.sum("n_months").alias("n"))
    known = L.applicant_status_summary(history).where("overdue_months > 0").select("ID", "overdue_months")
    assert known.count() > 0 and summed.exceptAll(known).count() == known.exceptAll(summed).count() == 0


def test_vintages_count_defaults_from_their_first_month(spark):
    rows = [(1, -3, "0"), (1, -2, "2"), (1, -1, "C"), (2, -3, "X"), (2, 0, "3"), (2, 0, "3"), (3, 0, "c")]
    got = L.vintage_default_curves(spark.createDataFrame(rows, HISTORY)).collect()
    assert sorted(map(tuple, got)) == [(-3, 0, 2, 0, 0.0), (-3, 1, 2, 1, 0.5), (-3, 2, 2, 1, 0.5), (-3, 3, 2, 2, 1.0), (0, 0, 1, 0, 0.0)]


def test_drift_matches_a_search_over_all_values(spark):
    rng = np.random.default_rng(2)
    fields = NUMBER_FIELDS + LEVEL_FIELDS
    answers = lambda n: [[*np.round(rng.lognormal(3, 2, 5), 1).tolist(), *rng.choice(["a", "b", "c"], 11).tolist()] for _ in range(n)]
    new, known = answers(70), answers(90)
    known[0][-1] = None
    schema = ", ".join([f"{f} double" for f in NUMBER_FIELDS] + [f"{f} string" for f in LEVEL_FIELDS])
    sent = spark.createDataFrame([("x" if i < 40 else "y", *a) for i, a in enumerate(new)], "month string, " + schema)
    rows = input_drift(sent, spark.createDataFrame(known, schema)).collect()
    assert len(rows) == 32
    for r in rows:
        at = fields.index(r.field)
        a, b = [x[at] for x in (new[:40] if r.month == "x" else new[40:])], [x[at] for x in known]
        if r.field in NUMBER_FIELDS:
            want = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
        else:
            want = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in {*a, *b}) / 2
        assert r.n_requests == len(a) and r.distance == pytest.approx(want)


@pytest.mark.parametrize("at_once", [3, 1000])
def test_quantiles_narrow_down_to_the_exact_values(spark, at_once):
    rng = np.random.default_rng(4)
    groups = {"wide": np.exp(rng.normal(0, 20, 300)), "whole": rng.integers(-5, 5, 400).astype(float), "one": np.array([7.0]), "same": np.full(50, -1.5),
              "near": 1e6 + rng.random(200) * 1e-6}
    rows = spark.createDataFrame([(g, float(v)) for g, own in groups.items() for v in own], "g string, v double")
    counts = rows.groupBy("g", "v").agg(F.count("*").alias("f")).cache()
    got = {r.g: r.quantiles for r in exact_quantiles(counts, "g", [0.0, 0.25, 0.5, 0.9, 1.0], at_once).collect()}
    counts.unpersist()
    for g, own in groups.items():
        assert got[g] == pytest.approx(np.quantile(own, [0.0, 0.25, 0.5, 0.9, 1.0]).tolist(), rel=1e-12)


def test_running_sums_cross_buckets(spark):
    rows = [("a", float(v), n) for n, v in enumerate([-1000, -3.5, -0.1, 0, 0.2, 5, 6, 1e9])] + [("b", 1.0, 4)]
    table = spark.createDataFrame(rows, "g string, v double, n long")
    got = running_sums(table, ["n"], "v", value_bucket(F.col("v")), ["g"]).orderBy("g", "v").collect()
    assert [r.n for r in got] == [0, 1, 3, 6, 10, 15, 21, 28, 4]
