"""Applicants who hang together through shared user accounts or emails."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.components import components
from riskloom.operators.integrity import email_norm
from riskloom.operators.labels import risk_label
from riskloom.session import stored


def linked_applicants(details: DataFrame, users: DataFrame, history: DataFrame) -> DataFrame:
    """Every applicant in a group of two or more, with the group's size and its other risky members.

    Everyone who shares an account or an email is linked to the smallest applicant
    with it, so a key that very many share gives one link for each of them and
    never a pair of each two.  Null accounts and null emails link nobody.
    """
    owners = details.select("applicant_id", "user_id").dropna().distinct()
    emails = users.where(F.col("email").isNotNull()).select("user_id", email_norm("email").alias("email")).distinct()
    shared = stored(
        owners.select("applicant_id", F.concat(F.lit("account "), "user_id").alias("key")).unionByName(
            owners.join(emails, "user_id").select("applicant_id", F.concat(F.lit("email "), "email").alias("key"))), "shared-keys")
    first = shared.groupBy("key").agg(F.min("applicant_id").alias("first"), F.max("applicant_id").alias("last")).where("first < last")
    found = components(shared.join(first, "key").select(F.col("applicant_id").alias("a"), F.col("first").alias("b")))
    members = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    risky = risk_label(history).where("TARGET = 1").select(F.col("ID").alias("node"), F.lit(1).alias("risky"))
    judged = stored(members.join(risky, "node", "left").fillna(0, "risky"), "linked-applicants")
    groups = judged.groupBy("root").agg(F.count("*").alias("group_size"), F.sum("risky").alias("all_risky"))
    return judged.join(groups, "root").select(
        F.col("node").alias("applicant_id"), F.col("root").alias("group_id"), "group_size", (F.col("all_risky") - F.col("risky")).alias("risky_others"))
