"""Corpus jobs over a folder of tables; each takes ``(spark, tables_dir)``.

Every job applies one operator of this subpackage to the whole ``documents``
table.  Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import byte_bpe, collocations, language, line_dedup, merkle, neighbour_quality, packing, quality, simhash, token_files, toxicity
from riskloom.llm.storage import new_path, stored


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed random share of the documents, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two of three parts of the labelled ones."""
    docs = _documents(spark, tables_dir).withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    model = language.fit(docs.filter("not held_out"))
    return docs.select("doc_id", "held_out", model.predict(F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", "p.accepted")


def byte_bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level BPE ranks and decode it again; digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    both = _documents(spark, tables_dir).select("doc_id", byte_bpe.encode_and_decode(F.col("text"), ranks).alias("b"))
    return both.select("doc_id", "b.ids", "b.data").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; checksums of the pieces."""
    pieces = packing.pack(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "boundary")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list each document's place and checksum."""
    path = new_path(spark, "token-files")
    token_files.write(_documents(spark, tables_dir), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_documents(spark, tables_dir), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return line_dedup.delete_repeated_runs(_documents(spark, tables_dir)).select("doc_id", "text", "removed_lines")


def edited_document_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter comes from the next document, and compare them."""
    n = F.length("text")
    moved = F.floor(n / 4).cast("int")
    edited = F.concat(F.left(F.col("text"), n - moved), F.left(F.col("next_text"), moved))
    texts = merkle.with_next_text(_documents(spark, tables_dir)).select("doc_id", "text", "next_text", edited.alias("edited"))
    trees = texts.select("doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         *(merkle.tree(F.col(c)).alias(f"{c}_tree") for c in ("text", "edited", "next_text")))
    own, changed, following = F.col("text_tree"), F.col("edited_tree"), F.col("next_text_tree")
    return trees.select("doc_id", "n_chars", "edited_sha256", merkle.root(own).alias("fingerprint"), merkle.root(changed).alias("edited_fingerprint"),
                        merkle.likeness(own, changed).alias("near_edited"), merkle.likeness(own, following).alias("near_next"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(_documents(spark, tables_dir).select("doc_id", "text", "lang")).select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")))


def toxicity_model(docs: DataFrame, tables_dir: str, sample: int = 20_000) -> toxicity.ToxicityModel:
    """Learned from four of five parts of the labelled documents among ``docs``, ``sample`` labels at most."""
    labels = docs.sparkSession.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").filter(_fold(5) != 0).dropna()
    # ``sample`` rows of two numbers: no text is moved to find the labelled ones.
    drawn = F.broadcast(labels.orderBy(F.xxhash64("doc_id", F.lit(5)), "doc_id").limit(sample))
    return toxicity.fit(stored(docs.select("doc_id", "text").join(drawn, "doc_id"), "labelled-texts"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _documents(spark, tables_dir)
    score = toxicity_model(docs, tables_dir).score(F.col("text"))
    scored = docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by its nearest labelled ones, learned from two of three parts of the labels."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(_fold(3) != 1)
    model = neighbour_quality.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = docs.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language over all documents."""
    return collocations.collocations(_documents(spark, tables_dir))
