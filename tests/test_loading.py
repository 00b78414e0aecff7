"""Loading of the app's tables against inserting the rows one by one."""

from __future__ import annotations

import pytest

from riskloom.operators import integrity as I
from riskloom.operators.loading import load_table
from riskloom.plans.integrity import load_app_database
from riskloom.sources.tables import ORDER_COL, read_table


def inserted_one_by_one(tables: dict[str, list[dict]]) -> list[tuple]:
    """(table, key, reasons) of every refused row, from rows in file order."""
    holds, refused = {}, []
    for name, rows in tables.items():
        keys = [(c, rule) for t, c, rule in I.KEYS if t == name]
        holds.update({(name, c): set() for c, _ in keys})
        for row in sorted(rows, key=lambda r: r[keys[0][0]]):
            reasons = [f"{c}:not_null" for t, c in I.NOT_NULL if t == name and row[c] is None]
            reasons += [f"{c}:max_length" for t, c, n in I.MAX_LENGTH if t == name and len(row[c] or "") > n]
            reasons += [f"{c}:foreign_key" for t, c, parent, key in I.FOREIGN_KEYS if t == name and row[c] is not None and row[c] not in holds[parent, key]]
            reasons += [f"{c}:{rule}" for c, rule in keys if row[c] is not None and row[c] in holds[name, c]]
            if reasons:
                refused.append((name, row[keys[0][0]], tuple(sorted(reasons))))
            else:
                for c, _ in keys:
                    holds[name, c].add(row[c])
    return sorted(refused)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refused_rows_are_those_of_single_inserts(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    got = load_app_database(spark, root, f"{tmp_path}/db")
    rows = {t: [r.asDict() for r in read_table(spark, root, t, file_order=True).orderBy(ORDER_COL).collect()] for t in I.APP_TABLES}
    want = inserted_one_by_one(rows)
    assert want and sorted((r.table_name, r.row_id, tuple(r.reasons)) for r in got.collect()) == want
    loaded = {t: spark.read.parquet(f"{tmp_path}/db/{t}.parquet") for t in I.APP_TABLES}
    assert I.schema_integrity_report(loaded).where("n_violations > 0").count() == 0
    assert sum(t.count() for t in loaded.values()) + len(want) == sum(map(len, rows.values()))


def test_a_refused_row_blocks_no_later_one(spark):
    """Made-up users whose keys and emails hang together in a chain."""
    chain = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "c"), (4, "b"), (5, None), (6, "d"), (6, "a")]
    users = [(key, "Ann Vale", email, "h", "Customer", order) for order, (key, email) in enumerate(chain)]
    rows = spark.createDataFrame(users, f"user_id long, name string, email string, password_hash string, role string, {ORDER_COL} long")
    got = {r[ORDER_COL]: r.reasons for r in load_table("app_users", rows, {}).collect()}
    assert got == {0: [], 1: ["user_id:primary_key"], 2: [], 3: ["user_id:primary_key"], 4: [], 5: ["email:unique"], 6: ["email:not_null"], 7: [],
                   8: ["email:unique", "user_id:primary_key"]}
    assert load_table("app_users", rows.limit(0), {}).count() == 0


def test_whole_rows_are_moved_only_to_join_their_reasons(spark, capsys):
    """One join holds whole users, though they have two keys, which are checked apart."""
    users = [(1, "Ann Vale", "a", "h", "Customer", 0), (2, "Bo Lund", "a", "h", "Customer", 1)]  # made up for the test
    rows = spark.createDataFrame(users, f"user_id long, name string, email string, password_hash string, role string, {ORDER_COL} long")
    load_table("app_users", rows, {}).explain("simple")
    plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
    assert "password_hash" in plan and plan.count("Join") == 1
