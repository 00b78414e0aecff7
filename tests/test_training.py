"""Model properties: the logistic fit is the stated optimum, bundles reload to
the same predictions, and scoring requests encode like training rows."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.models import training as T
from riskloom.models.features import feature_columns
from riskloom.plans import modelling as M


@pytest.fixture(scope="module")
def features(spark, sf001):
    table, _, vocab = M.feature_table(spark, sf001)
    return table.persist(), vocab


def test_logistic_gradient_vanishes(spark, sf001, features):
    table, vocab = features
    feats = feature_columns(vocab)
    coef = {r["feature"]: r["coefficient"] for r in M.train_logistic(spark, sf001).collect()}
    pdf = table.toPandas()
    x = pdf[feats].astype(float).to_numpy()
    sd = x.std(0)
    sd[(x.max(0) == x.min(0)) | (sd == 0)] = 1.0
    z = (x - x.mean(0)) / sd
    y = pdf["TARGET"].to_numpy()
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    s = np.where(y == 1, 1.0, -1.0)
    beta = np.array([coef[f] for f in feats])
    margin = s * (coef["intercept"] + z @ beta)
    g = 1.0 / (1.0 + np.exp(margin))
    grad_beta = beta - (w * s * g) @ z
    grad_b = -(w * s * g).sum()
    assert np.abs(grad_beta).max() < 0.05 and abs(grad_b) < 0.05
    assert coef["FLAG_MOBIL"] == pytest.approx(0.0, abs=1e-6) or x[:, feats.index("FLAG_MOBIL")].std() > 0


def test_comparison_selects_the_best_f1(spark, sf001):
    # Small, stated settings: this checks the comparison table and selection rule.
    settings = T.ModelSettings(forest_trees=5, forest_max_depth=6, boost_rounds=5, tree_max_depth=8,
                               logistic_max_iter=30)
    out = tempfile.mkdtemp(prefix="select-")
    comparison, bundle = M.select_model(spark, sf001, out, settings)
    rows = comparison.metrics.collect()
    assert sorted(r["model"] for r in rows) == sorted(T.MODEL_NAMES)
    for r in rows:
        for m in ("accuracy", "precision", "recall", "f1"):
            assert 0.0 <= r[m] <= 1.0
    best = sorted(rows, key=lambda r: (-r["f1"], r["model"]))[0]
    assert [r["model"] for r in rows if r["selected"]] == [best["model"]] == [bundle.model_name]
    csv = spark.read.option("header", True).csv(f"{out}/comparison")
    assert csv.count() == 4 and "f1" in csv.columns
    reg = spark.read.parquet(f"{out}/registry")
    assert reg.count() == 4 and reg.where(F.col("model_file").isNotNull()).count() == 1


def test_feature_table_survives_a_csv_round_trip(spark, features):
    from riskloom.models.features import read_features, write_features

    table, vocab = features
    path = tempfile.mkdtemp(prefix="features-") + "/csv"
    write_features(table, path)
    back = read_features(spark, path)
    assert back.columns == table.columns and len(feature_columns(vocab)) == len(table.columns) - 2
    cast = table.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in back.dtypes])
    assert back.exceptAll(cast).count() == 0 and cast.exceptAll(back).count() == 0


def test_many_feature_rows_are_dealt_over_several_tasks(spark, sf001, monkeypatch):
    monkeypatch.setattr(T, "FEWEST_ROWS", 500)
    monkeypatch.setattr(T, "MOST_ROWS", 300)
    rows, _ = M.split_features(spark, sf001)
    n = rows.count()
    assert len(rows.inputFiles()) >= n / 300 > 1
    dealt = T.spread(rows.coalesce(1), n)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == n and max(sizes) < 2 * 300
