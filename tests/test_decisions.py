"""Appending and merging decisions into a prediction store."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from riskloom.plans import decisions as D
from riskloom.sources.tables import read_table

LOAD = dt.datetime(2026, 7, 1)


def rule_decisions(candidates):
    """Decisions from a fixed rule (even request ids rejected), standing in for a model."""
    rejected = F.col("request_id") % 2 == 0
    return candidates.select(
        "request_id",
        F.when(rejected, "Rejected").otherwise("Approved").alias("approval_result"),
        F.when(rejected, "High Risk").otherwise("Low Risk").alias("risk_category"),
    )


def test_append_is_dense_and_idempotent(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-") + "/p"
    read_table(spark, sf001, "approval_prediction").write.parquet(store)
    before = spark.read.parquet(store)
    n0, top = before.count(), before.agg(F.max("prediction_id")).first()[0]
    cands = D.valid_request_candidates(spark, sf001)
    added = D.append_decisions(spark, store, cands, rule_decisions, 9, LOAD)
    k = added.count()
    after = spark.read.parquet(store)
    assert k > 0 and after.count() == n0 + k
    ids = sorted(r[0] for r in added.select("prediction_id").collect())
    assert ids == list(range(top + 1, top + k + 1))
    assert added.select("applicant_id").distinct().count() == k
    assert added.join(before.select("applicant_id"), "applicant_id").count() == 0
    again = D.append_decisions(spark, store, cands, rule_decisions, 9, LOAD)
    assert again.count() == 0 and spark.read.parquet(store).count() == n0 + k


def test_merge_keeps_first_decision_and_is_idempotent(spark, sf001):
    store = tempfile.mkdtemp(prefix="merge-") + "/p"
    batch = read_table(spark, sf001, "approval_prediction")
    batch.limit(0).write.parquet(store)
    merged, rejected = D.merge_decisions(spark, batch, store, LOAD)
    n = merged.count()
    assert n == merged.select("applicant_id").distinct().count()
    assert merged.where(F.col("prediction_date").isNull()).count() == 0
    assert rejected.where(F.col("applicant_id").isNotNull() & F.col("model_id").isNotNull()
                          & F.col("approval_result").isNotNull()).count() == 0
    merged2, _ = D.merge_decisions(spark, batch, store, LOAD)
    assert merged2.count() == n


def test_history_store_takes_a_file_once(spark, sf0001):
    store = tempfile.mkdtemp(prefix="history-") + "/h"
    before = spark.read.parquet(f"{sf0001}/credit_history.parquet")
    before.write.parquet(store)
    n = D.append_credit_history(spark, sf0001, store).count()
    assert n > 0 and D.append_credit_history(spark, sf0001, store).count() == 0
    assert spark.read.parquet(store).count() == before.count() + n
