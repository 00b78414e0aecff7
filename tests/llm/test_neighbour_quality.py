"""Quality votes on made-up texts: plain prose is good, texts full of marks are not."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import neighbour_quality as nq


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(3)
    words = ["river", "stone", "walks", "over", "the", "hill", "and", "sings", "a", "song", "of", "old", "days"]
    prose = [" ".join(rng.choice(words, 40)).capitalize() + "." for _ in range(120)]
    marks = [" ".join(w + m for w, m in zip(rng.choice(words, 40), rng.choice(["$$$", "%%%", "||"], 40))) for _ in range(120)]
    rows = [(i, t) for i, t in enumerate(prose + marks)]
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, "δοκιμή"), (903, "river " * 300_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 3] + [(950, 1), (1, None)], "doc_id long, label int")
    return docs, labels


def test_texts_without_a_label_are_told_apart(tables):
    docs, labels = tables
    scores = {r.doc_id: r.s for r in docs.select("doc_id", nq.fit(docs, labels).score(F.col("text")).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i < 120) for i in range(0, 240, 3))
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[900] == scores[901] == pytest.approx(0.5, abs=0.02)


def test_votes_match_a_plain_search(tables):
    docs, labels = tables
    model = nq.fit(docs, labels, neighbours=7)
    texts = [r.text.encode() for r in docs.filter("doc_id < 240 and doc_id % 30 = 0").collect()]
    for text, vote in zip(texts, model.votes(texts)):
        own = np.sqrt(nq.term_counts([text])[0]) @ model.projection
        near = sorted(((float(own @ v / np.linalg.norm(own)), y) for v, y in zip(model.vectors, model.labels)), reverse=True)[:7]
        assert vote == pytest.approx(sum(c * y for c, y in near) / sum(c for c, _ in near), abs=1e-4)


def test_repeated_ids_vote_once_and_the_sample_is_bounded(tables):
    docs, labels = tables
    assert len(nq.fit(docs.unionByName(docs), labels.unionByName(labels)).labels) == 160
    assert len(nq.fit(docs, labels, sample=20).labels) == 20


def test_nothing_to_learn_from(tables):
    docs, labels = tables
    assert np.isnan(nq.fit(docs, labels.limit(0)).votes([b"a"])).all()
    assert docs.limit(0).select(nq.fit(docs.limit(0), labels).score(F.col("text"))).count() == 0
