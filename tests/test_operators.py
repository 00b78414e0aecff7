"""Operators on small hand-built tables, including odd rows."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskloom.operators import cleaning, labels, profiling, ranking

APP_SCHEMA = "ID long, AMT_INCOME_TOTAL double, CODE_GENDER string, _row_order long"


def test_first_row_wins_whatever_the_partitioning(spark):
    rows = [(1, 100.0, "F", 0), (2, 50.0, "M", 1), (1, 200.0, "F", 2), (1, 100.0, "F", 3), (3, None, None, 4)]
    df = spark.createDataFrame(rows, APP_SCHEMA)
    for parts in (1, 3, 7):
        out = {r["ID"]: r["AMT_INCOME_TOTAL"] for r in cleaning.dedup_applications(df.repartition(parts)).collect()}
        assert out == {1: 100.0, 2: 50.0, 3: None}


def test_duplicate_report_separates_copies_from_versions(spark):
    rows = [(1, 100.0, "F", 0), (1, 200.0, "F", 1), (1, 100.0, "F", 2), (2, 5.0, None, 3), (2, 5.0, None, 4), (3, 1.0, "M", 5)]
    df = spark.createDataFrame(rows, APP_SCHEMA)
    got = {r["ID"]: tuple(r)[1:] for r in cleaning.duplicate_application_report(df).collect()}
    assert got == {1: (3, 2, 1, 100.0), 2: (2, 1, 1, 5.0)}


def test_risk_label_examples(spark):
    hist = [(1, s) for s in ["0", "1", "C", "X"]] + [(2, "C"), (2, "2"), (3, "5"), (4, None), (5, "Z"), (6, " 2")]
    df = spark.createDataFrame(hist, "ID long, STATUS string")
    got = {r["ID"]: r["TARGET"] for r in labels.risk_label(df).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0}


def test_inner_join_drops_both_unmatched_sides(spark):
    apps = spark.createDataFrame([(1, 10.0, "F", 0), (2, 20.0, "M", 1)], APP_SCHEMA)
    hist = spark.createDataFrame([(1, "0"), (9, "2")], "ID long, STATUS string")
    got = labels.labelled_applicants(apps, hist).select("ID", "TARGET").collect()
    assert [tuple(r) for r in got] == [(1, 0)]


def test_status_history_keeps_nulls_and_file_order(spark):
    rows = [(1, "C", 5), (1, None, 2), (1, "0", 9), (2, "X", 1), (1, "0", 3)]
    df = spark.createDataFrame(rows, "ID long, STATUS string, _row_order long").repartition(3)
    got = {r["ID"]: (r["statuses"], r["n_months"]) for r in labels.status_history(df).collect()}
    assert got == {1: ([None, "0", "C", "0"], 4), 2: (["X"], 1)}


def test_describe_numeric_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v int")
    r = profiling.describe_numeric(df, ["v"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 3.25)
    assert r["std"] == pytest.approx(1.290994, abs=1e-6)


def test_describe_numeric_single_value_has_no_std(spark):
    df = spark.createDataFrame([(7,), (None,)], "v int")
    r = profiling.describe_numeric(df, ["v"]).first()
    assert r["count"] == 1 and r["std"] is None and r["q50"] == 7.0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    assert [r["n"] for r in profiling.histogram(df, "x", 2).orderBy("bin").collect()] == [1, 2]
    const = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    hist = profiling.histogram(const, "x", 4).orderBy("bin").collect()
    assert [r["n"] for r in hist] == [0, 0, 2, 0]
    assert hist[0]["lo"] == 0.5 and hist[-1]["hi"] == 1.5


def test_histogram_matches_numpy(spark):
    import numpy as np

    values = [0.1 * i ** 1.5 for i in range(500)] + [3.0] * 7
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["n"] for r in profiling.histogram(df, "x", 37).orderBy("bin").collect()]
    assert got == list(np.histogram(values, bins=37)[0])


def test_correlation_pairwise_complete_and_constant(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 5.0, 5.0), (4.0, 9.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["x"], r["y"]): r["r"] for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.963123, abs=1e-6)
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 100]] + [(None, 1.0)], "k string, v double")
    r = profiling.box_stats(df, "v", "k").first()
    assert (r["q1"], r["median"], r["q3"], r["low_whisker"], r["high_whisker"], r["n_outside"]) == (2, 3, 4, 1, 4, 1)


def test_rank_in_order_equals_a_plain_window(spark):
    df = spark.range(3000).select(
        (F.col("id") % 3).alias("g"), F.xxhash64(F.lit(7), "id").alias("h"), F.col("id"))
    fast = ranking.rank_in_order(df, ["h", "id"], ranking.hash_bucket(F.col("h"), 6), ["g"])
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("h", "id")))
    assert fast.exceptAll(plain.select(*fast.columns)).count() == 0
    assert fast.count() == 3000


def test_value_at_position_picks_the_order_statistic(spark):
    vals = spark.createDataFrame([(1, float(v)) for v in range(1, 101)] + [(2, 5.0)], "run long, v double")
    pos = spark.createDataFrame([(1, 95), (2, 0)], "run long, _pos long")
    got = {r["run"]: r["value"] for r in ranking.value_at_position(vals, ["run"], "v", pos, F.floor(F.col("_v") / 10)).collect()}
    assert got == {1: 96.0, 2: 5.0}


def test_label_join_coverage_counts(spark):
    apps = spark.createDataFrame([(1,), (2,), (2,), (None,)], "ID long")
    hist = spark.createDataFrame([(2,), (3,), (3,)], "ID long")
    r = labels.label_join_coverage(apps, hist).first()
    assert tuple(r) == (2, 2, 1, 1, 1)


def test_roll_rates_pair_consecutive_months(spark):
    rows = [(1, -2, "0"), (1, -1, "1"), (1, -1, "1"), (1, 0, "C"), (2, -1, "0"), (2, 0, None), (3, -5, "X"), (3, -3, "X")]
    df = spark.createDataFrame(rows, "ID long, MONTHS_BALANCE int, STATUS string")
    got = {(r["from_status"], r["to_status"]): (r["n"], r["share"]) for r in labels.status_roll_rates(df).collect()}
    assert got == {("0", "1"): (1, 1.0), ("1", "C"): (1, 1.0)}


def test_pandas_dedup_agrees(spark):
    pdf = pd.DataFrame({"ID": [3, 1, 3, 2, 1], "AMT_INCOME_TOTAL": [1.0, 2.0, 3.0, 4.0, 5.0],
                        "CODE_GENDER": ["M", "F", None, "F", "M"], "_row_order": [0, 1, 2, 3, 4]})
    expected = pdf.drop_duplicates("ID").set_index("ID")["AMT_INCOME_TOTAL"].to_dict()
    got = {r["ID"]: r["AMT_INCOME_TOTAL"] for r in cleaning.dedup_applications(spark.createDataFrame(pdf, APP_SCHEMA)).collect()}
    assert got == expected


def test_value_at_position_with_heavy_ties_matches_sorting(spark):
    import random

    rnd = random.Random(3)
    data = {1: [5.0] * 700 + [rnd.uniform(0, 10) for _ in range(300)], 2: [0.25] * 40, 3: [7.5]}
    rows = [(g, v) for g, vs in data.items() for v in vs]
    vals = spark.createDataFrame(rows, "run long, v double")
    wanted = {1: [0, 299, 300, 650, 999], 2: [0, 39], 3: [0]}
    for i in range(max(len(p) for p in wanted.values())):
        pos_rows = [(g, ps[i]) for g, ps in wanted.items() if i < len(ps)]
        pos = spark.createDataFrame(pos_rows, "run long, _pos long")
        got = {r["run"]: r["value"] for r in ranking.value_at_position(vals, ["run"], "v", pos, F.floor(F.col("_v"))).collect()}
        assert got == {g: sorted(data[g])[p] for g, p in pos_rows}


def test_preview_takes_the_first_rows_in_order(spark):
    df = spark.createDataFrame([(i, 10 - i) for i in range(10)], "a int, _row_order int")
    assert [r.a for r in profiling.preview(df, "_row_order", 3).collect()] == [9, 8, 7]
