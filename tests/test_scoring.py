"""Lenient scoring, the model registry, stored decisions and the cut-off table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from riskloom.models import registry as RG
from riskloom.models.training import BOOSTED, ModelSettings
from riskloom.plans import modelling as M

# Small, stated settings: these tests check the plumbing, not model quality.
SMALL = ModelSettings(forest_trees=3, forest_max_depth=4, boost_rounds=2, tree_max_depth=5, logistic_max_iter=10)


def made_up_request(**fields):
    """A valid request, made up for the tests, with some fields changed."""
    own = {"gender": "M", "age": "40", "own_car": "Y", "own_realty": "N", "children": "1", "family_members": "3", "income": "150000.5",
           "income_type": "Working", "education_type": "Higher education", "family_status": "Married", "housing_type": "With parents",
           "occupation_type": "Unknown", "employed_years": "2.5", "work_phone": "N", "phone": "N", "email": "Y"}
    return {**own, **fields}


def test_requests_that_keep_the_form_rules_get_the_same_decision(spark, sf0001):
    strict = M.score_request_batch(spark, sf0001, settings=SMALL)
    lenient = M.score_requests_lenient(spark, sf0001, SMALL)
    assert lenient.columns == ["request_id", "applicant_id", "approval_result", "risk_category", "error"]
    assert lenient.count() == strict.count() == lenient.select("request_id").distinct().count()
    valid = strict.where("error is null")
    assert valid.count() > 0 and valid.exceptAll(lenient).count() == 0
    assert lenient.where("error is null").count() > valid.count()
    assert lenient.where("(error is null) = (approval_result is null)").count() == 0


def test_every_training_run_gets_new_ids(spark, sf0001):
    registry = tempfile.mkdtemp(prefix="registry-") + "/r"
    old = spark.read.parquet(f"{sf0001}/ml_model.parquet")
    RG.start_registry(old, registry)
    top = old.agg(F.max("model_id")).first()[0]
    first = M.register_trained_models(spark, sf0001, registry, SMALL).orderBy("model_id").collect()
    assert [r.model_id for r in first if r.is_new] == [top + i for i in range(1, 5)]
    assert [r.algorithm_type for r in first if r.is_new] == ["Logistic Regression", "Decision Tree", "Random Forest", "Gradient Boosted Trees"]
    assert first[-1].model_name == f"{BOOSTED} Model" and sum(r.model_file is not None for r in first if r.is_new) == 1
    RG.claim_ids(spark, registry, 2)  # a run that fails before it adds its models
    second = M.register_trained_models(spark, sf0001, registry, SMALL)
    assert sorted(r.model_id for r in second.where("is_new").collect()) == [top + i for i in range(7, 11)]
    kept = RG.read_registry(spark, registry)
    assert kept.count() == kept.select("model_id").distinct().count() == old.count() + 8
    assert old.select(*kept.columns).exceptAll(kept).count() == 0


def test_an_empty_registry_starts_at_one(spark):
    registry = tempfile.mkdtemp(prefix="registry-") + "/r"
    RG.start_registry(spark.createDataFrame([], RG.MODEL_SCHEMA), registry)
    assert RG.register(spark, registry, [("A", "a", None, None), ("B", "b", 0.5, "f")]) == [1, 2]


def test_new_decisions_are_stored_once(spark, sf0001):
    from riskloom.plans.decisions import assign_prediction_ids

    store = tempfile.mkdtemp(prefix="store-") + "/p"
    before = spark.read.parquet(f"{sf0001}/approval_prediction.parquet")
    before.write.parquet(store)
    added = M.append_new_decisions(spark, sf0001, store, SMALL)
    n = added.count()
    assert n > 0 and added.exceptAll(assign_prediction_ids(spark, sf0001)).count() == 0
    new = spark.read.parquet(store).join(added.select("prediction_id"), "prediction_id")
    assert new.count() == n and new.where("approval_result is null or risk_category is null or model_id is null").count() == 0
    assert M.append_new_decisions(spark, sf0001, store, SMALL).count() == 0
    assert spark.read.parquet(store).count() == before.count() + n


def test_the_middle_cutoff_is_the_model_comparison(spark, sf0001):
    table = M.approval_cutoff_table(spark, sf0001, SMALL).where("cutoff_pct = 50")
    known = {r["model"]: r for r in M.selection(spark, sf0001, SMALL).comparison.metrics.collect()}
    rows = table.collect()
    assert len(rows) == 4
    for r in rows:
        assert (r.precision, r.recall, r.f1) == pytest.approx(tuple(known[r.model][m] for m in ("precision", "recall", "f1")))


def test_daily_rejections_match_the_batch_decisions(spark, sf0001):
    shares = M.daily_rejection_share_by_model(spark, sf0001, SMALL)
    best = M.selection(spark, sf0001, SMALL).comparison.best
    assert shares.groupBy("day").agg(F.count("*"), F.count_distinct("n")).where("`count(1)` <> 4 or `count(DISTINCT n)` <> 1").count() == 0
    day = spark.read.parquet(f"{sf0001}/score_requests.parquet").select("request_id", F.to_date("submitted_at").alias("day")).distinct()
    rejected = M.score_request_batch(spark, sf0001, settings=SMALL).where("approval_result = 'Rejected'").join(day, "request_id").groupBy("day").count()
    want = {r.day: r["count"] for r in rejected.collect()}
    assert {r.day: r.rejected for r in shares.where(F.col("model") == best).collect() if r.rejected} == want
