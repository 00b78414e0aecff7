"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.periodic_runs import SquareCatchers, find_runs, runs_of


def searched(words):
    n, found = len(words), []
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1) if end == start else end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


repeats = st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=9), st.integers(1, 40)).map(lambda p: (p[0] * 40)[:p[1]])


@settings(max_examples=300, deadline=None)
@given(st.lists(repeats, max_size=5), st.lists(st.integers(1, 20), min_size=1))
def test_runs_match_a_search_however_the_words_arrive(pieces, steps):
    words = [w for piece in pieces for w in piece]
    assert [*map(tuple, runs_of(words).tolist())] == searched(words)
    catchers, at = SquareCatchers(), 0
    values = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    while at < len(words):
        catchers.append(values[at:at + steps[at % len(steps)]])
        at += steps[at % len(steps)]
    assert [*map(tuple, catchers.runs().tolist())] == searched(words)


def test_texts_with_and_without_runs(spark):
    texts = [None, "", " \n", "no run here", "go\ngo go\tgo  go go on", "x y " * 6, "la la la la la", "a b " * 300_000 + "end"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = docs.select("doc_id", "runs", find_runs(F.col("text")).alias("f")).orderBy("doc_id").collect()
    assert [[tuple(r) for r in row.f.runs] for row in rows] == [[], [], [], [], [(0, 6, 1)], [(0, 6, 1)], [], [(0, 600_000, 2)]]
    assert [row.f.collapsed for row in rows] == ["", "", "", "no run here", "go on", "x y", "la la la la la", "a b end"]
    assert docs.filter("false").select(find_runs(F.col("text"))).count() == 0
