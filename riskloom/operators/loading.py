"""Loading of the approval app's tables into a database in which every declared rule holds.

The result is that of inserting the rows one by one, in the order of their primary
key and then of the file, with each broken row refused.  A refused row takes no key
and is no parent, so refusals spread to the rows that refer to it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.integrity import FOREIGN_KEYS, KEYS, MAX_LENGTH, NOT_NULL
from riskloom.session import stored
from riskloom.sources.tables import ORDER_COL


def _accepted(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """``place`` and keys of the rows that are inserted, of ``candidates`` that break no other rule.

    A row that comes first for all its keys goes in; the others with one of its
    keys are refused, which can make further rows the first.  Nearly all rows are
    settled in the first round.
    """
    waiting, accepted = stored(candidates, "waiting-rows"), []
    while not waiting.isEmpty():
        firsts = waiting
        for i, key in enumerate(keys):
            # The join is on the minimum's own row, so a key that many rows share gives one match.
            least = waiting.groupBy(F.col(key).alias(f"key{i}")).agg(F.min("place").alias(f"place{i}"))
            firsts = firsts.join(least, (F.col("place") == F.col(f"place{i}")) & (F.col(key) == F.col(f"key{i}")), "left_semi")
        accepted.append(stored(firsts, "accepted-rows"))
        for key in keys:
            waiting = waiting.join(accepted[-1].select(key), key, "left_anti")
        waiting = stored(waiting.select(*candidates.columns), "waiting-rows")
    result = accepted[0] if accepted else waiting
    for more in accepted[1:]:
        result = result.unionByName(more)
    return result


def _doubtful(checked: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``checked`` that break a rule already or share a key with another row; all others are inserted."""
    found = [checked.where(F.size("reasons") > 0)]
    for key in keys:
        # Hashes are shorter than keys, and one that two keys share only adds rows to be looked at.
        hashed = F.xxhash64(key)
        shared = checked.groupBy(hashed.alias("hash")).agg(F.count("*").alias("n")).where("n > 1")
        found.append(checked.join(shared, hashed == F.col("hash"), "left_semi"))
    return reduce(DataFrame.unionByName, found).dropDuplicates([ORDER_COL])


def load_table(name: str, rows: DataFrame, loaded: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` (with their file order) and ``reasons``, the rules that each breaks; none if it is inserted.

    ``loaded`` holds the tables that were loaded before, which foreign keys refer to.
    Only the keys of the rows are moved to check them, and whole rows only to join the
    reasons of the refused ones.
    """
    keys = [(column, rule) for table, column, rule in KEYS if table == name]
    columns = [column for column, _ in keys]
    # A primary key is never null either, as no database takes such a row.
    required = [c for t, c in NOT_NULL if t == name] + [c for c, rule in keys if rule == "primary_key"]
    rules = [(f"{c}:not_null", F.col(c).isNull()) for c in required]
    rules += [(f"{c}:max_length", F.char_length(c) > n) for t, c, n in MAX_LENGTH if t == name]
    references = [(column, parent, parent_key) for child, column, parent, parent_key in FOREIGN_KEYS if child == name]
    broken = F.array_compact(F.array(*(F.when(failed, F.lit(rule)) for rule, failed in rules)))
    checked = rows.select(ORDER_COL, *dict.fromkeys(columns + [column for column, _, _ in references]), broken.alias("reasons"))
    for column, parent, parent_key in references:
        known = loaded[parent].select(F.col(parent_key).alias(f"_{column}"))  # a key, so no row is repeated
        lost = F.col(column).isNotNull() & F.col(f"_{column}").isNull()
        checked = checked.join(known, F.col(column) == F.col(f"_{column}"), "left").withColumn(
            "reasons", F.when(lost, F.array_append("reasons", F.lit(f"{column}:foreign_key"))).otherwise(F.col("reasons"))).drop(f"_{column}")
    checked = stored(checked.select(ORDER_COL, *columns, "reasons"), f"checked-{name}")

    place = F.struct(columns[0], ORDER_COL)
    doubtful = stored(_doubtful(checked, columns).withColumn("place", place), f"doubtful-{name}")
    accepted = stored(_accepted(doubtful.where(F.size("reasons") == 0).select("place", *columns), columns), f"accepted-{name}")
    taken = []
    for column, rule in keys:
        holder = accepted.select(F.col(column).alias(f"_{column}"), F.col("place").alias(f"_{column}_place"))
        doubtful = doubtful.join(holder, F.col(column) == F.col(f"_{column}"), "left")
        taken.append(F.when(F.col(f"_{column}_place") < F.col("place"), F.lit(f"{column}:{rule}")))
    reasons = F.array_sort(F.concat("reasons", F.array_compact(F.array(*taken))))
    refused = stored(doubtful.select(F.col(ORDER_COL).alias("_refused"), reasons.alias("reasons")).where(F.size("reasons") > 0), f"refused-{name}")
    return rows.join(refused, F.col(ORDER_COL) == F.col("_refused"), "left").select(
        *rows.columns, F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"))
