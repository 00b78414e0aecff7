"""Split, scaling, weights and metric rules, plus the published metric values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.models import training as T
from riskloom.models.scaling import scaler_stats
from riskloom.models.weights import class_weights

# Confusion counts (tp, fp, fn, tn) that reproduce the published comparison of
# the four models, and the published (accuracy, precision, recall, f1, roc_auc).
PUBLISHED = {
    "Logistic Regression": ((62, 2921, 61, 4248), (0.591059, 0.020784, 0.504065, 0.039923, 0.548308)),
    "Decision Tree": ((54, 256, 69, 6913), (0.955431, 0.174194, 0.439024, 0.249423, 0.701658)),
    "Random Forest": ((46, 214, 77, 6955), (0.960093, 0.176923, 0.373984, 0.240209, 0.672066)),
    "XGBoost": ((58, 411, 65, 6758), (0.934723, 0.123667, 0.471545, 0.195946, 0.707107)),
}


def expand(spark, model, tp, fp, fn, tn):
    rows = [(model, 1, 1)] * tp + [(model, 0, 1)] * fp + [(model, 1, 0)] * fn + [(model, 0, 0)] * tn
    return spark.createDataFrame(rows, "model string, label int, prediction int")


def test_class_weights_example(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "TARGET int")
    got = {r["TARGET"]: (r["n"], r["balanced_weight"], r["positive_weight"]) for r in class_weights(df).collect()}
    assert got == {0: (8, 0.625, 1.0), 1: (2, 2.5, 4.0)}


def test_scaler_uses_population_std_and_unit_scale_for_constants(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 5)], "a int, c int")
    got = {r["feature"]: (r["mean"], r["scale"]) for r in scaler_stats(df, ["a", "c"]).collect()}
    assert got["a"] == pytest.approx((2.5, 1.118034), abs=1e-6)
    assert got["c"] == (5.0, 1.0)


def test_scaler_aggregate_stays_short_with_many_features(spark):
    names = [f"f{i}" for i in range(40)]
    df = spark.createDataFrame([tuple(range(40)), tuple(range(2, 42))], ", ".join(f"{n} int" for n in names))
    stats = scaler_stats(df, names)
    assert [(r["feature"], r["position"], r["mean"], r["scale"]) for r in stats.orderBy("position").collect()] == [
        (n, i + 1, i + 1.0, 1.0) for i, n in enumerate(names)]
    assert stats._jdf.queryExecution().sparkPlan().toString().count("partial_avg(") == 1


def test_scaler_lists_every_feature_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a int, b int")
    assert [tuple(r) for r in scaler_stats(df, ["a", "b"]).orderBy("position").collect()] == [("a", 1, None, None), ("b", 2, None, None)]


def test_rows_are_scaled_once_for_a_fit(spark):
    scaled = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        scaled.add(1)
        return float(x)

    rows = spark.range(200).select((F.col("id") % 2).cast("int").alias("TARGET"), counted("id").alias("a"))
    T.fit_scaled_model(rows, ["a"], T.TREE, T.ModelSettings(tree_max_depth=2), [("a", 100.0, 50.0)])
    assert scaled.value == 200
