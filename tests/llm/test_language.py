"""Language identification on made-up rows and on held-out documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.llm import language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 3 = 1"))
    model = language.fit(docs.filter("not held_out"))
    scored = docs.filter("held_out").select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert sum(r.lang == r.p.language for r in scored) / len(scored) > 0.98
    assert all(0 <= r.p.score <= 1 for r in scored)
    assert sum(r.p.accepted for r in scored) / len(scored) > 0.9


def test_odd_texts(spark):
    # Made-up rows: short words of two languages, and texts without letters.
    rows = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("", "de"), ("123 !!", "en"), ("lost", None), ("the end", "en")] * 3
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit(docs)
    found = {r.text: r.p for r in docs.select("text", model.predict(F.col("text")).alias("p")).collect()}
    assert {found[t].language for t in (None, "", "123 !!")} == {"und"}
    assert found["the cat and the dog"].language == "en" and found["der Hund und die Katze"].language == "de"
    far = spark.createDataFrame([("日本語のテキスト",)], "text string").select(model.predict(F.col("text")).alias("p")).first().p
    assert far.language in ("en", "de") and not far.accepted


def test_nothing_learned(spark):
    docs = spark.createDataFrame([("text", None)], "text string, lang string")
    assert docs.select(language.fit(docs).predict(F.col("text")).alias("p")).first().p.language == "und"


def test_long_text_counts_as_its_parts():
    text = "abc déf, " * 60_000
    whole, size = language.ngram_counts([text]), language.PART_CHARS
    try:
        language.PART_CHARS = 1 << 30
        assert (language.ngram_counts([text]) == whole).all()
    finally:
        language.PART_CHARS = size
