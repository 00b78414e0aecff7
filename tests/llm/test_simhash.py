"""Fingerprints, links and components against brute force on made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from riskloom.llm import simhash
from riskloom.operators.components import components


def plain_components(nodes, pairs):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 240)] + [(5, 5)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    roots = plain_components({x for p in pairs for x in p}, pairs)
    found = dict(components(spark.createDataFrame(pairs * 2, "a long, b long")).collect())
    assert found == {n: r for n, r in roots.items() if n != r}


@pytest.mark.parametrize("distance", [0, 1, 3])
def test_every_near_pair_is_found(spark, distance, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 40)  # so that keys are split
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {c ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for c in centres for _ in range(12)} | {0, 1, 3, (1 << 64) - 1}
    values |= {centres[0] ^ i for i in range(200)}
    rows = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    found = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.links(rows, distance).collect()]
    near = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= distance]
    assert all((a ^ b).bit_count() <= distance for a, b in found)
    assert plain_components(values, found) == plain_components(values, near)


def test_near_duplicates_of_odd_documents(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    base = rng.choices(words, k=400)
    # Made-up documents: exact and near copies, other case, no words, one word.
    texts = [" ".join(base), " ".join(base).upper(), "\n".join(base), " ".join([*base, "extra"]), None, "", " \t ", "one", "One", "é one", " ".join(rng.choices(words, k=400))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)], "doc_id long, text string, fingerprint int")
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: r.fingerprint % (1 << 64) for r in rows}
    assert len(rows) == len(texts) + 1
    assert prints == {i: simhash.fingerprint_of(t) for i, t in enumerate(texts)}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints, near)
    assert prints[0] == prints[1] == prints[2] and prints[4] == prints[5] == prints[6] == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_hashes_are_those_of_the_session(spark):
    text = "Some short"
    assert spark.range(1).select(F.xxhash64(F.lit(text.lower()))).first()[0] % (1 << 64) == simhash.fingerprint_of(text)
