"""Audit rules on small made-up tables (names and emails are invented)."""

from __future__ import annotations

import datetime as dt

from riskloom.operators import integrity as I

T0 = dt.datetime(2026, 1, 1)
USERS = "user_id long, name string, email string, password_hash string, role string, created_at timestamp"


def test_emails_differing_by_case_or_white_space_are_grouped(spark):
    rows = [
        (1, "Ann Vale", "Ann@Mail.test", "h", "Customer", T0),
        (2, "Ann Vale", " ann@mail.test\t", "h", "Customer", T0),
        (3, "Ann Vale", " ann@mail.test", "h", "Customer", T0),
        (4, "Bo Lind", "bo@mail.test", "h", "Customer", T0),
        (5, "Bo Lind", "bo@mail.test", "h", "Customer", T0),
        (6, "Cy Ode", "cy@mail.test", "h", "Customer", T0),
        (7, "No Mail", None, "h", "Customer", T0),
    ]
    got = {r["email_norm"]: (r["n_users"], r["user_ids"], r["n_spellings"])
           for r in I.email_near_duplicates(spark.createDataFrame(rows, USERS)).collect()}
    assert got == {"ann@mail.test": (3, [1, 2, 3], 3), "bo@mail.test": (2, [4, 5], 1)}


def test_length_limits_count_characters_not_bytes(spark):
    users = spark.createDataFrame([
        (1, "é" * 100, "a@b.test", "h", "Customer", T0),
        (2, "x" * 101, "c@d.test", "h", "Customer", T0),
        (3, "ok", None, None, "r" * 51, T0),
    ], USERS)
    empty = {
        "applicant_details": "applicant_id long, user_id long, income_type string, education_type string, "
                             "family_status string, housing_type string, employment_days int",
        "credit_history": "history_id long, applicant_id long, months_balance int, payment_status string, "
                          "overdue_status string",
        "ml_model": "model_id long, model_name string, algorithm_type string, accuracy double, model_file string",
        "approval_prediction": "prediction_id long, applicant_id long, model_id long, approval_result string, "
                               "risk_category string, prediction_date timestamp",
    }
    tables = {"app_users": users, **{t: spark.createDataFrame([], s) for t, s in empty.items()}}
    got = {(r["table_name"], r["column_name"], r["rule"]): r["n_violations"]
           for r in I.column_rule_violations(tables).collect()}
    assert got[("app_users", "name", "max_length")] == 1
    assert got[("app_users", "role", "max_length")] == 1
    assert got[("app_users", "email", "not_null")] == 1 and got[("app_users", "password_hash", "not_null")] == 1
    assert got[("ml_model", "model_name", "not_null")] == 0
    report = {(r["table_name"], r["column_name"], r["rule"]): r["n_violations"]
              for r in I.schema_integrity_report(tables).collect()}
    assert len(report) == len(I.NOT_NULL) + len(I.MAX_LENGTH) + len(I.KEYS) + len(I.FOREIGN_KEYS)
    assert report[("app_users", "user_id", "primary_key")] == 0
