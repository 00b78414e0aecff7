"""Line deduplication, Merkle trees and quality rules against brute force on made-up rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from riskloom.llm import line_dedup, merkle, quality

WORDS = [f"w{i}" for i in range(3000)]
LETTERS = str.maketrans("0123456789", "klmnopqrst")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def test_later_passages_go_and_others_stay(spark):
    rng = random.Random(3)
    passage = "\n".join(sentence(rng, 20) for _ in range(4))
    line, short = sentence(rng, 60), sentence(rng, 10)
    own = [sentence(rng, 30) for _ in range(8)]
    # Made-up documents: a passage and a long line that repeat, a short line that repeats, a full copy, no text.
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n\n{passage}\n{short}", f"{short}\n{line}\n{own[3]}", f"{own[4]}\n  {line} \n{short}", f"{own[0]}\n{passage}\n{own[1]}", None, "", own[5]]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(3)
    found = {r.doc_id: r for r in line_dedup.delete_repeated_runs(docs).collect()}
    expected = [texts[0], f"{own[2]}\n\n{short}", texts[2], f"{own[4]}\n{short}", "", None, "", own[5]]
    assert [found[i].text for i in range(len(texts))] == expected
    assert [found[i].row for i in range(len(texts))] == list(range(len(texts)))
    assert found[1].removed_lines == 4 and found[0].removed_lines == 0
    assert line_dedup.delete_repeated_runs(docs.limit(0)).count() == 0


def test_no_long_repeat_is_left(spark):
    rng = random.Random(8)
    lines = [sentence(rng, rng.choice([3, 12, 26, 55])) for _ in range(30)]
    docs = [(i, "\n".join(rng.choices(lines, k=12))) for i in range(40)]
    cleaned = dict(line_dedup.delete_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string")).select("doc_id", "text").collect())
    long = Counter(line for text in cleaned.values() for line in text.split("\n") if len(line.split()) >= 50)
    assert max(long.values()) == 1
    assert {line for _, text in docs for line in text.split("\n")} == {line for text in cleaned.values() for line in text.split("\n") if line}


def test_passages_inside_lines_go(spark):
    rng = random.Random(5)
    passage, own = sentence(rng, 60), [sentence(rng, 30) for _ in range(4)]
    # Made-up lines that differ around the same passage, once broken over two lines.
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}  {passage} {own[3]}\nend", f"{own[3]} {passage.replace(' ', chr(10), 1)} {own[0]}"]
    found = line_dedup.delete_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [texts[0], f"{own[2]} {own[3]}\nend", f"{own[3]}\n{own[0]}"]
    assert [r.removed_lines for r in found] == [0, 1, 2]


def test_short_lines_go_from_the_least_length_on(spark):
    rng = random.Random(9)
    lines = {n: sentence(rng, n) for n in (11, 12, 20, 49)}
    # Made-up documents that share only single lines; extra columns with awkward names.
    docs = [(i, "\n".join(f"{sentence(rng, 15)}\n{line}" for line in lines.values()), i, i) for i in range(100)]
    found = line_dedup.delete_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string, `a.b` int, removed_lines int")).orderBy("doc_id").collect()
    counts = Counter(line for r in found for line in r.text.split("\n"))
    assert [counts[line] for line in lines.values()] == [100, 1, 1, 1]
    assert len(counts) == 404 and [r["a.b"] for r in found] == list(range(100))
    assert [r.removed_lines for r in found] == [0] + [3] * 99


def test_a_text_of_a_million_words(spark):
    rng = random.Random(10)
    long, passage = sentence(rng, 1_000_000), sentence(rng, 70)
    docs = spark.createDataFrame([(1, f"{passage}\n{long}"), (2, f"begin {long} middle {passage} end")], "doc_id long, text string")
    assert [r.text for r in line_dedup.delete_repeated_runs(docs).orderBy("doc_id").collect()] == [f"{passage}\n{long}", "begin middle end"]


def test_trees_find_edits(spark):
    texts = ["One two three. Four five.\nSecond line.\n\nNext section here.", "One two three. Four five.\nSecond LINE.\n\nNext section here.", "", None, "  \n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", merkle.tree(F.col("text")).alias("t"))
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.i") <= F.col("b.i")).select(
        "a.i", F.col("b.i").alias("j"), (merkle.root(F.col("a.t")) == merkle.root(F.col("b.t"))).alias("same"),
        merkle.likeness(F.col("a.t"), F.col("b.t")).alias("near"), merkle.edited_paragraphs(F.col("a.t"), F.col("b.t")).alias("edits"))
    found = {(r.i, r.j): r for r in pairs.collect()}
    assert {k for k, r in found.items() if r.same} == {(i, i) for i in range(5)} | {(2, 3)}
    assert found[0, 0].near == found[2, 3].near == 1.0 and 0.5 < found[0, 1].near < 1 and found[0, 2].near == 0
    assert [tuple(e) for e in found[0, 1].edits] == [(0, 1)] and found[0, 0].edits == []


def test_next_text_follows_the_ids(spark):
    ids = random.Random(1).sample(range(-10**12, 10**12), 300)
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(7)
    found = {r.doc_id: r.next_text for r in merkle.with_next_text(docs).collect()}
    ids.sort()
    assert found == {a: f"t{b}" for a, b in zip(ids, [*ids[1:], ids[0]])}
    only = merkle.with_next_text(docs.orderBy("doc_id").limit(1)).first()
    assert only.next_text == only.text


def test_next_text_follows_large_and_text_ids(spark):
    large = [1, *(2**53 + i for i in range(6)), 2**62, 2**62 + 1]
    for kind, ids in ("long", large), ("string", sorted(["", "doc", *(f"doc-{i}é" for i in range(150))])):
        docs = spark.createDataFrame([(x, f"t{len(ids) - i}") for i, x in enumerate(ids)], f"doc_id {kind}, text string").repartition(5)
        found = {r.doc_id: r.next_text for r in merkle.with_next_text(docs).collect()}
        assert found == {x: f"t{(len(ids) - i - 2) % len(ids) + 1}" for i, x in enumerate(ids)}


def plain_counts(text):
    words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "a b c", "a b c a b c", "x x x x x", "é## ü\n\n é## ü\né## ü", *("".join(rng.choices(["a", "b", " ", "\n", "*", "é", "\t"], k=200)) for _ in range(30))]
    docs = spark.createDataFrame([(i, t, None if i % 3 else "xx", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, _m int")
    for r in quality.judge(docs).collect():
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == plain_counts(texts[r.doc_id])
        assert q.base_failed == (q.n_words < 50 or q.n_repeat_words * 100 > 50 * q.n_words) and not (q.base_failed and q.kept)
    assert quality.judge(docs.limit(0)).count() == 0


def test_documents_without_a_language_are_held_against_the_nearest(spark):
    rng = random.Random(6)
    # Made-up languages: every other word is one of ten that only the language has.
    text = lambda lang: " ".join(f"{lang}{rng.choice('abcdefghij')} {rng.choice(WORDS).translate(LETTERS)}" for _ in range(200))
    rows = [(text(lang), lang) for lang in ("xa", "yb", "zc", "wd") for _ in range(30)]
    rows += [(text(lang), None) for lang in ("xa", "yb", "zc", "wd")] + [(text("xa"), ""), (text("other"), None), (text("other"), "rare")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    found = quality.judge(docs).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(len(rows)))
    assert [r.quality.kept for r in found[120:]] == [True] * 5 + [False] * 2
