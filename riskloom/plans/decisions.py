"""Jobs over scoring requests and the stored approval decisions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.metrics import evaluate
from riskloom.operators import predictions as PR
from riskloom.operators import requests as RQ
from riskloom.operators.cleaning import first_by_key
from riskloom.operators.drift import applicant_answers, input_drift
from riskloom.operators.labels import risk_label
from riskloom.plans.common import applications, credit_record, labelled
from riskloom.session import new_work_dir, stored
from riskloom.sources.tables import read_table

# Load time used for stored decisions without a date (UTC).
DEFAULT_LOAD_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)


def utc_literal(moment: dt.datetime) -> F.Column:
    """A timestamp literal for a naive UTC datetime, independent of time zones."""
    aware = moment.replace(tzinfo=dt.timezone.utc) if moment.tzinfo is None else moment
    micros = int(aware.timestamp()) * 1_000_000 + aware.microsecond
    return F.timestamp_micros(F.lit(micros))


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_requests")


def form_levels(spark: SparkSession, root: str) -> DataFrame:
    """The accepted values of the closed-list fields, read from the applicants once."""
    return stored(RQ.form_levels(applications(spark, root, False)), "form-levels")


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Form-rule check of every distinct scoring request."""
    return RQ.validate_requests(requests(spark, root), form_levels(spark, root))


def rejection_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of rejection reasons (a request counts once per reason)."""
    checked = RQ.with_reasons(requests(spark, root), form_levels(spark, root))
    unique = checked.select("request_id", PR.utc_day(F.col("submitted_at")).alias("day"), "reasons").distinct()
    reasons = unique.select("day", F.explode("reasons").alias("reason"))
    return reasons.groupBy("day", "reason").agg(F.count("*").cast("long").alias("n"))


def daily_approval_rates(spark: SparkSession, root: str) -> DataFrame:
    return PR.daily_approval_rates(read_table(spark, root, "approval_prediction"))


def decision_metrics_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Stored decisions judged against the repayment label, per model."""
    scored = PR.decisions_vs_labels(read_table(spark, root, "approval_prediction"),
                                    risk_label(credit_record(spark, root)))
    return evaluate(scored, "model_id", weight="n").select(
        F.col("model_id").cast("long"), "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "roc_auc")


def request_input_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per month and form field, the distance between valid requests and labelled applicants."""
    checked = RQ.with_reasons(requests(spark, root), form_levels(spark, root)).where("valid")
    month = F.trunc(PR.utc_day(F.col("submitted_at")), "month")
    sent = checked.select("request_id", month.alias("month"), *RQ.FORM_FIELDS).dropDuplicates(["request_id"])
    return input_drift(stored(sent.drop("request_id"), "drift-requests"), applicant_answers(labelled(spark, root)))


def valid_request_candidates(spark: SparkSession, root: str) -> DataFrame:
    checked = RQ.with_reasons(requests(spark, root), form_levels(spark, root))
    return checked.where("valid").select("request_id", "applicant_id", "received_at").distinct()


def assign_prediction_ids(spark: SparkSession, root: str) -> DataFrame:
    """New decisions to append, numbered after the stored prediction ids."""
    return PR.assign_prediction_ids(valid_request_candidates(spark, root), read_table(spark, root, "approval_prediction"))


def append_decisions(spark: SparkSession, store_path: str, candidates: DataFrame, decide: Callable[[DataFrame], DataFrame],
                     model_id: int, load_time: dt.datetime | None = None) -> DataFrame:
    """Append the first decision of each new applicant to the prediction store.

    ``candidates``: valid requests (request_id, applicant_id, received_at);
    ``decide``: from the kept ones (request_id) to their decisions (request_id,
    approval_result, risk_category).  New rows get ids after the store's largest
    one and the load time as prediction date.  The rows are written apart before
    the append, so the write never reads the store it extends; a re-run finds
    every applicant stored and appends nothing.  Returns the appended rows.
    """
    store = spark.read.parquet(store_path)
    assigned = stored(PR.assign_prediction_ids(candidates, store), "assigned-ids")
    when = utc_literal(load_time) if load_time is not None else F.current_timestamp()
    rows = assigned.join(decide(assigned).select("request_id", "approval_result", "risk_category"), "request_id").select(
        "request_id", "prediction_id", "applicant_id", F.lit(model_id).cast("long").alias("model_id"),
        "approval_result", "risk_category", when.alias("prediction_date"),
    )
    rows = stored(rows, "new-decisions")
    rows.select(*store.columns).write.mode("append").parquet(store_path)
    return rows


def upsert_approval_predictions(spark: SparkSession, root: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Merge the stored decisions, as an incoming batch, into an empty store.

    Rejected rows go to a table beside the store.
    """
    store_path = new_work_dir(spark, "prediction-store") + "/store"
    batch = read_table(spark, root, "approval_prediction")
    batch.limit(0).write.mode("overwrite").parquet(store_path)
    merged, rejected = merge_decisions(spark, batch, store_path, load_time)
    rejected.write.parquet(f"{store_path}-rejected")
    return merged


def merge_decisions(spark: SparkSession, batch: DataFrame, store_path: str,
                    load_time: dt.datetime = DEFAULT_LOAD_TIME) -> tuple[DataFrame, DataFrame]:
    """Append the batch's first decision per new applicant to the store.

    Returns (the store after the merge, the rejected batch rows).  Rows of
    applicants the store already holds are dropped, so merging the same batch
    again appends nothing.
    """
    kept, rejected = PR.clean_decision_batch(batch, utc_literal(load_time))
    store = spark.read.parquet(store_path)
    fresh = PR.merge_first_wins(store, kept.select(*store.columns))
    fresh.write.mode("append").parquet(store_path)
    return spark.read.parquet(store_path), rejected


def decision_fairness_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Stored decisions of each model compared across gender, age and family status."""
    columns = ["CODE_GENDER", "DAYS_BIRTH", "NAME_FAMILY_STATUS"]
    return PR.decision_fairness(read_table(spark, root, "approval_prediction"), first_by_key(applications(spark, root), "ID", columns=columns),
                                risk_label(credit_record(spark, root)))


def append_credit_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the repayment file's new months to the app's history table.

    Without a ``store`` folder a new one starts from the stored history.  Rows
    with an unknown, too long status go to a table of their own.  Returns the
    appended rows; a second run on the same file appends nothing.
    """
    work = new_work_dir(spark, "credit-history")
    if store is None:
        store = f"{work}/store"
        read_table(spark, root, "credit_history").write.parquet(store)
    held = spark.read.parquet(store)
    new, aside = PR.new_history_rows(credit_record(spark, root), held, read_table(spark, root, "applicant_details"))
    aside.write.parquet(f"{work}/set-aside")
    new.select(*held.columns).write.mode("append").parquet(store)
    return new
