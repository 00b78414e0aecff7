"""Stages of the corpus pipeline on made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_repeated_rows_are_kept_once(spark):
    rng = random.Random(2)
    one, two, three = (" ".join(f"w{rng.randrange(3000)}" for _ in range(80)) for _ in range(3))
    # Made-up rows: one that repeats, an id with two unlike texts, a copy under another id, texts without an id.
    rows = [(1, one), (1, one), (2, two), (2, three), (3, two), (None, one[:200]), (None, two[:200]), (None, two[:200])]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, one), (2, two), (2, three), (None, one[:200]), (None, two[:200])], key=repr)
