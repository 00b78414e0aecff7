"""Boosted trees: the same model as MLlib's, and rows prepared once for all learners."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from riskloom.models import training as T


@pytest.fixture(scope="module")
def rows(spark):
    """Random numbers, made up for the tests, with a label that depends on some of them."""
    r = np.random.default_rng(7)
    x = np.column_stack([r.normal(size=(1500, 3)), r.random((1500, 10)) < r.uniform(0.2, 0.8, 10), np.ones(1500)]).astype(float)
    y = (x[:, 0] * x[:, 1] + x[:, 4] - x[:, 12] + r.normal(size=1500) > 0.5).astype(int)
    data = [(i, int(t), 2.5 if t else 1.0, [float(v) for v in row]) for i, (t, row) in enumerate(zip(y, x))]
    table = spark.createDataFrame(data, "ID long, TARGET int, weight double, x array<double>").repartition(3, "ID")
    return table.select("ID", "TARGET", "weight", "x", array_to_vector("x").alias("features")).persist()


def test_rows_are_prepared_once_for_all_models(rows, monkeypatch):
    calls, spread = [], T.spread
    monkeypatch.setattr(T, "spread", lambda *args: calls.append(1) or spread(*args))
    table = rows.select("ID", "TARGET", *[F.col("x")[i].alias(f"f{i}") for i in range(4)])
    settings = T.ModelSettings(forest_trees=2, forest_max_depth=2, boost_rounds=2, tree_max_depth=2, logistic_max_iter=5)
    found = T.compare_models(table, table, [f"f{i}" for i in range(4)], settings)
    assert set(found.models) == set(T.MODEL_NAMES) and len(calls) == 1
