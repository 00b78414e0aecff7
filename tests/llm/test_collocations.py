"""Phrase mining against plain counting, and its counters against dictionaries."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import quotient_filter as qf
from riskloom.llm.collocations import collocations


def counted_plainly(rows, min_count, top, inside=80):
    counts, words_of = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in often.items():
            for part in {p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                longer[part] = max(longer[part], a)
        rows = []
        for p, a in often.items():
            if not longer[p] or 100 * longer[p] < inside * a:
                score, _, left, right = min((2000000 * a // (n[p[:k]] + n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, words_of[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(found)


@pytest.mark.parametrize("sizes", [{}, {"chunk_words": 50, "bucket_keys": 20, "step_bits": 2}])
def test_phrases_match_plain_counting(spark, sizes):
    rng = np.random.default_rng(5)
    words = ["New", "york", "Über", "a", "b", "city", "the", "of", "日本", "x y"]
    texts = ["".join(w + e for w, e in zip(rng.choice(words, k), rng.choice([" ", " ", " ", "\t ", ", ", ".\n"], k))) for k in rng.integers(0, 60, 60)]
    rows = [(lang, text, 1) for lang, text in zip(["en", "de", None, "und", ""] * 12, texts)]
    rows += [("en", None, 2), (None, "", 3), ("en", " . ,\n", 4)] + [("en", "New York city hall of records", 5)] * 9
    docs = spark.createDataFrame(rows, "lang string, text string, rank int")
    got = collocations(docs, min_count=4, top=25, **sizes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == counted_plainly([r[:2] for r in rows], 4, 25)


def test_one_very_frequent_phrase_and_a_long_text(spark):
    rows = [("en", "again and again " * 20_000)] + [("en", "again and")] * 300
    got = collocations(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(map(tuple, got.collect())) == counted_plainly(rows, 30, 2000)


def test_no_rows_and_no_frequent_words(spark):
    for rows in ([], [("en", "each word once")]):
        assert collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.sampled_from([2, 7, 16, 34, 45, 63, 64]), st.sampled_from([0, 1, 5, 9]), st.data())
def test_filters_lose_nothing(width, known, data):
    half = st.integers(0, 2**width - 1)
    shards = data.draw(st.lists(st.dictionaries(st.tuples(half, half), st.integers(1, 2**40), max_size=30), max_size=4))
    bits = min(known, width)
    total, parts = Counter(), defaultdict(list)
    for shard in shards:
        total.update(shard)
        high, low = (np.array([key[i] for key in shard], "u8") for i in (0, 1))
        high, low = qf.permute(high, low, width)
        for bucket, packed in qf.buckets(qf.merged([qf.Counts(high, low, np.array([*shard.values()], "u8"))]), width, 0, bits):
            parts[bucket].append(qf.unpack(packed, width, bucket, bits))
    found = {}
    for filters in parts.values():
        one = qf.merged(filters)
        found.update(zip(zip(*(x.tolist() for x in qf.restore(one.high, one.low, width))), one.n.tolist()))
    assert found == total
