"""Early warnings and explained rejections: their laws, and a search field by field."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from riskloom.models.training import risk
from riskloom.operators.labels import account_months, repayment_snapshots
from riskloom.plans import modelling as M
from tests.conftest import data_dir


def test_early_warnings_rank_later_defaults_higher(spark, tmp_path):
    """On the larger tables, as the small ones have a handful of defaults in the tested month."""
    got = M.early_warning_model(spark, f"{data_dir()}/sf0.1", f"{tmp_path}/w").toPandas()
    assert got.ID.is_unique and got.default_risk.between(0, 1).all()
    bad, good = got[got.TARGET == 1].default_risk, got[got.TARGET == 0].default_risk
    assert len(bad) >= 50 and len(good) >= 50
    ranks = got.default_risk.rank()
    pairs_in_order = (ranks[bad.index].sum() - len(bad) * (len(bad) + 1) / 2) / (len(bad) * len(good))
    assert pairs_in_order > 0.5
    assert PipelineModel.load(f"{tmp_path}/w/model").stages
    assert spark.read.parquet(f"{tmp_path}/w/current_risk").where("default_risk between 0 and 1").count() > 0


def test_snapshots_know_nothing_of_later_months(spark, sf0001):
    history = spark.read.parquet(f"{sf0001}/credit_record.parquet")
    early = account_months(history.where("MONTHS_BALANCE <= -20")).drop("TARGET")
    full = account_months(history).where("as_of_month <= -20").drop("TARGET")
    assert early.count() > 0 and early.exceptAll(full).count() == full.exceptAll(early).count() == 0


def test_snapshots_of_odd_histories(spark):
    """Repeated rows, gaps, unknown months, statuses and IDs, made up for the test."""
    rows = [(1, -30, "0"), (1, -30, "0"), (1, -30, "C"), (1, -25, None), (1, -14, "1"), (1, -13, "X"), (1, -2, "2"), (1, -1, "0"),
            (2, -20, "0"), (2, None, "3"), (3, -20, " 2"), (3, None, "1"), (None, -20, "c"), (None, -9, "5"), (4, -20, "4"), (5, 0, "X")]
    got = repayment_snapshots(spark.createDataFrame(rows, "ID long, MONTHS_BALANCE int, STATUS string")).collect()
    assert {tuple(r) for r in got} == {
        (1, -30, 0, 1, 0, 0), (1, -25, 5, 1, 5, 0), (1, -14, 16, 1, 0, 1), (1, -13, 17, 1, 1, 1), (3, -20, 0, 0, None, 0), (None, -20, 0, 0, None, 1)}
    assert len(got) == 6 and [r.as_of_month for r in got if r.ID == 1] == [-30, -25, -14, -13]


def test_histories_are_shuffled_once_for_snapshots(spark, sf0001):
    plan = account_months(spark.read.parquet(f"{sf0001}/credit_record.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
