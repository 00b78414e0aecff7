"""Risk labels and repayment-history summaries.

An applicant is risky (TARGET 1) when any repayment STATUS is exactly one of the
60+ days overdue codes; null and other codes are safe.  The label is a per-ID
``max`` with a partial aggregate, so a placeholder ID holding a large share of
the history is reduced in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.status import code_of_severity, is_risky, severity
from riskloom.operators.cleaning import first_by_key
from riskloom.sources.tables import ORDER_COL


def risk_label(history: DataFrame, key: str = "ID", status: str = "STATUS") -> DataFrame:
    """(ID, TARGET): one row per distinct ID of the history."""
    return history.groupBy(key).agg(F.max(is_risky(status)).cast("int").alias("TARGET"))


def join_labels(apps: DataFrame, labels: DataFrame, key: str = "ID") -> DataFrame:
    """Inner equi-join on ID: applicants without history and history without
    applicants are both dropped."""
    return apps.join(labels, key, "inner")


def labelled_applicants(apps: DataFrame, history: DataFrame, order: str = ORDER_COL,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """First application per ID (file order) joined with its risk label.

    ``apps`` must carry ``order``.  ``columns`` limits the applicant columns
    carried through the first-row aggregate (default: all), so a report that
    needs one column reads one column from the scan.  Both sides are
    aggregates keyed by ID, so the join reuses their partitioning.  Null IDs
    never match.
    """
    first = first_by_key(apps.where(F.col("ID").isNotNull()), "ID", order, columns)
    labels = risk_label(history.where(F.col("ID").isNotNull()))
    return join_labels(first, labels)


def status_history(history: DataFrame, key: str = "ID", status: str = "STATUS",
                   order: str = ORDER_COL) -> DataFrame:
    """Each ID's statuses in file order, one element per row (nulls kept).

    The list of an ID is as long as its history, so a bulk placeholder ID gives
    one long row; collection is partial per task before the merge.
    """
    packed = F.struct(F.col(order).alias("o"), F.col(status).alias("s"))
    grouped = history.groupBy(key).agg(F.collect_list(packed).alias("_items"))
    return grouped.select(
        F.col(key),
        F.transform(F.array_sort("_items"), lambda x: x["s"]).alias("statuses"),
        F.size("_items").cast("long").alias("n_months"),
    )


def applicant_status_summary(history: DataFrame) -> DataFrame:
    """Per ID: rows, first and last month, worst known status and the number of
    distinct months with a 60+ days overdue status.

    One aggregate keyed by ID.  Overdue months are kept as a set per ID, which
    is bounded by the month axis (a few dozen values), not by the row count.
    """
    overdue = F.when(is_risky("STATUS") == 1, F.col("MONTHS_BALANCE"))
    per_id = history.groupBy("ID").agg(
        F.count("*").alias("n_rows"),
        F.min("MONTHS_BALANCE").alias("first_month"),
        F.max("MONTHS_BALANCE").alias("last_month"),
        F.max(severity("STATUS")).alias("_worst"),
        F.collect_set(overdue).alias("_overdue"),
    )
    return per_id.select(
        "ID",
        F.col("n_rows").cast("long"),
        F.col("first_month").cast("int"),
        F.col("last_month").cast("int"),
        code_of_severity(F.col("_worst")).alias("worst_status"),
        F.size("_overdue").cast("long").alias("overdue_months"),
    )


def delinquency_rate_by_month(history: DataFrame) -> DataFrame:
    """Per MONTHS_BALANCE: IDs with a row and IDs with a 60+ status that month."""
    per_id_month = history.groupBy("MONTHS_BALANCE", "ID").agg(F.max(is_risky("STATUS")).alias("_r"))
    per_month = per_id_month.groupBy("MONTHS_BALANCE").agg(
        F.count("*").alias("accounts"), F.sum("_r").alias("overdue_60")
    )
    return per_month.select(
        F.col("MONTHS_BALANCE").cast("int"),
        F.col("accounts").cast("long"),
        F.col("overdue_60").cast("long"),
        (F.col("overdue_60") / F.col("accounts")).alias("rate"),
    )


def status_roll_rates(history: DataFrame) -> DataFrame:
    """Transitions between the statuses of consecutive months of each ID.

    One aggregate keyed by ID collects the distinct (month, status) pairs of
    each ID -- a set bounded by months times status codes, even for a bulk ID,
    and merged map-side.  Pairs of month m and m + 1 are then matched inside
    the row, so the history is scanned once and no self-join is needed.
    """
    entries = F.struct(F.col("MONTHS_BALANCE").alias("m"), F.col("STATUS").alias("s"))
    per_id = (history.where(F.col("STATUS").isNotNull() & F.col("MONTHS_BALANCE").isNotNull())
              .groupBy("ID").agg(F.collect_set(entries).alias("_e")))
    pairs = F.flatten(F.transform(
        "_e",
        lambda a: F.transform(
            F.filter("_e", lambda b: b["m"] == a["m"] + 1),
            lambda b: F.struct(a["s"].alias("from_status"), b["s"].alias("to_status")),
        ),
    ))
    moves = per_id.select(F.inline(pairs))
    counts = moves.groupBy("from_status", "to_status").agg(F.count("*").alias("n"))
    totals = counts.groupBy("from_status").agg(F.sum("n").alias("_from_total"))
    return counts.join(totals, "from_status").select(
        "from_status", "to_status", F.col("n").cast("long"),
        (F.col("n") / F.col("_from_total")).alias("share"),
    )


def heavy_history_ids(history: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` IDs with the most history rows (ties to the smaller ID) and
    their share of all rows.  A top-k, planned as TakeOrderedAndProject."""
    total = history.select(F.count("*")).scalar()
    counts = history.groupBy("ID").agg(F.count("*").alias("n_rows"))
    top = counts.orderBy(F.desc("n_rows"), F.asc("ID")).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("ID"))).cast("int").alias("rank"),
        "ID",
        F.col("n_rows").cast("long"),
    )
    return ranked.withColumn("share", F.col("n_rows") / total)


def label_join_coverage(apps: DataFrame, history: DataFrame) -> DataFrame:
    """How many distinct IDs each side has and how many the inner join keeps.

    One union and one aggregate keyed by ID instead of a full outer join."""
    a = apps.where(F.col("ID").isNotNull()).select("ID", F.lit(1).alias("_a"), F.lit(0).alias("_h"))
    h = history.where(F.col("ID").isNotNull()).select("ID", F.lit(0).alias("_a"), F.lit(1).alias("_h"))
    per_id = a.unionByName(h).groupBy("ID").agg(F.max("_a").alias("_a"), F.max("_h").alias("_h"))
    agg = per_id.agg(
        F.sum("_a").alias("n_applicants"),
        F.sum("_h").alias("n_history_ids"),
        F.sum(F.col("_a") * F.col("_h")).alias("n_matched"),
    )
    return agg.select(
        F.coalesce(F.col("n_applicants"), F.lit(0)).cast("long").alias("n_applicants"),
        F.coalesce(F.col("n_history_ids"), F.lit(0)).cast("long").alias("n_history_ids"),
        F.coalesce(F.col("n_matched"), F.lit(0)).cast("long").alias("n_matched"),
    ).select(
        "n_applicants", "n_history_ids", "n_matched",
        (F.col("n_applicants") - F.col("n_matched")).alias("n_without_history"),
        (F.col("n_history_ids") - F.col("n_matched")).alias("n_history_without_applicant"),
    )


def delinquency_episodes(history: DataFrame) -> DataFrame:
    """Unbroken spells of months with a 60+ days overdue status, per ID.

    Rows are first reduced to one per ID and month, so an ID is never more than
    its months.  Within an ID, overdue months in a row keep the same distance to
    their number.
    """
    months = history.groupBy("ID", F.col("MONTHS_BALANCE").alias("month")).agg(
        F.max(F.when(is_risky("STATUS") == 1, F.col("STATUS"))).alias("worst"))
    own = Window.partitionBy("ID")
    overdue = months.withColumn("last", F.max("month").over(own)).where(F.col("worst").isNotNull())
    spells = overdue.withColumn("spell", F.col("month") - F.row_number().over(own.orderBy("month")))
    return spells.groupBy("ID", "spell").agg(
        F.min("month").cast("int").alias("start_month"), F.max("month").cast("int").alias("end_month"),
        F.count("*").alias("n_months"), F.max("worst").alias("worst_status"), (F.max("month") < F.max("last")).alias("ended"),
    ).drop("spell")


def vintage_default_curves(history: DataFrame) -> DataFrame:
    """Share of the IDs opened in one month that were ever 60+ days overdue, by age in months.

    One aggregate per ID gives its months and its first overdue month; each ID
    then counts once in every month it has and once as a new default.  The running
    totals are taken over one row for each cohort and age.
    """
    month = F.col("MONTHS_BALANCE")
    per_id = history.groupBy("ID").agg(
        F.min(month).alias("opening_month"), F.min(F.when(is_risky("STATUS") == 1, month)).alias("first_default"), F.collect_set(month).alias("months"))
    seen = per_id.select("opening_month", "first_default", F.explode("months").alias("month"))
    ages = seen.groupBy("opening_month", (F.col("month") - F.col("opening_month")).cast("long").alias("months_on_book")).agg(
        F.count("*").alias("n"), F.count_if(F.col("month") == F.col("first_default")).alias("new"))
    cohort = Window.partitionBy("opening_month")
    # Every ID has a row in its opening month.
    return ages.select(
        F.col("opening_month").cast("int"), "months_on_book",
        F.max(F.when(F.col("months_on_book") == 0, F.col("n"))).over(cohort).alias("accounts"),
        F.sum("new").over(cohort.orderBy("months_on_book")).alias("defaulted"),
    ).withColumn("default_rate", F.col("defaulted") / F.col("accounts"))


def account_months(history: DataFrame, horizon: int = 12) -> DataFrame:
    """What was known about each ID in each month before its first default, and ``TARGET``:
    whether it defaulted within the next ``horizon`` months.

    One aggregate per ID gives its months, its late ones and its first default, so
    the history is shuffled once and an ID is never more than its months, however
    many rows it has.
    """
    month = F.col("MONTHS_BALANCE").cast("int")
    # A default in an unknown month counts as earlier than every known month.
    default_month = F.coalesce(month, F.lit(-2**31))
    per_id = history.groupBy("ID").agg(
        F.collect_set(month).alias("months"), F.min(month).alias("opening_month"),
        F.collect_set(F.when(F.col("STATUS").isin("0", "1"), month)).alias("late"),
        F.min(F.when(is_risky("STATUS") == 1, default_month)).alias("first_default"))
    as_of, first_default = F.col("as_of_month"), F.col("first_default")
    # In month order, so that a model fitted on the rows sums them in the same order in every run.
    known = per_id.select("ID", F.explode(F.sort_array("months")).alias("as_of_month"), "opening_month", "late", "first_default").where(
        first_default.isNull() | (as_of < first_default))
    return known.select(
        "ID", "as_of_month",
        (as_of - F.col("opening_month")).cast("long").alias("months_on_book"),
        F.size(F.filter("late", lambda m: m.between(as_of - (horizon - 1), as_of))).cast("long").alias("late_months"),
        (as_of - F.array_max(F.filter("late", lambda m: m <= as_of))).cast("long").alias("months_since_late"),
        F.coalesce(first_default <= as_of + horizon, F.lit(False)).cast("int").alias("TARGET"),
    )


def repayment_snapshots(history: DataFrame, horizon: int = 12) -> DataFrame:
    """The account months whose next ``horizon`` months are all in the file."""
    latest = history.select(F.max("MONTHS_BALANCE")).scalar()
    return account_months(history, horizon).where(F.col("as_of_month") <= latest - horizon)
