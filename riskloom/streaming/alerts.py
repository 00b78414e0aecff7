"""Overdue alerts from the repayment feed.

An approved applicant gets one alert, for the first row in file order that shows
them 60 or more days overdue.  The stream keeps one mark for each alerted ID, so
later rows raise nothing, however the feed is cut into batches; marks and output
follow the query's checkpoint, so a stop loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.functions.status import is_risky
from riskloom.operators.predictions import APPROVED
from riskloom.streaming.sinks import run_available

ALERT_SCHEMA = "ID long, prediction_id long, model_id long, alert_month int, alert_status string"


def first_alert(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest row of an ID that has no alert yet; one row is held at a time."""
    first = None
    for rows in batches:
        if not state.exists:
            rows = rows if first is None else pd.concat([first, rows])
            first = rows.sort_values(["file", "position"]).head(1)
    if first is not None:
        state.update((True,))
        yield first[["ID", "prediction_id", "model_id", "alert_month", "alert_status"]]


def overdue_alerts(history: DataFrame, decisions: DataFrame) -> DataFrame:
    """Alerts of a stream of repayment files.

    ``decisions`` holds the one decision of each applicant.  Rows that are not
    overdue, or whose applicant was not approved, never reach the state.
    """
    approved = decisions.where(F.col("approval_result") == APPROVED).select(F.col("applicant_id").alias("ID"), "prediction_id", "model_id")
    overdue = history.where(is_risky("STATUS") == 1).select(
        "ID", F.col("MONTHS_BALANCE").cast("int").alias("alert_month"), F.col("STATUS").alias("alert_status"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position"))
    return overdue.join(approved, "ID").groupBy("ID").applyInPandasWithState(
        first_alert, ALERT_SCHEMA, "alerted boolean", "append", GroupStateTimeout.NoTimeout)


def run_alerts(history: DataFrame, decisions: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append the alerts of all files that have arrived to a Parquet table, each exactly once."""
    run_available(overdue_alerts(history, decisions).writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .outputMode("append").trigger(availableNow=True).start(out_path))
