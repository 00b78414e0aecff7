"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that its predecessor kept
and the folder of tables.  Every result is written as Parquet in the folder that
``spark.checkpoint.dir`` names and read again by the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import jobs, line_dedup, packing, quality, simhash
from riskloom.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs).filter("quality.kept").select(docs.columns)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    return docs.filter(jobs.toxicity_model(docs, tables_dir).score(F.col("text")) < 0.5)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    cleaned = line_dedup.delete_repeated_runs(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates, once.

    Texts that share an id are told apart, so unlike ones all stay.
    """
    # Rows travel as one column, so that no name can clash; the key is one plain text, which join and grouping share.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.struct("doc_id", F.xxhash64("text").alias("copy")).alias("key"), "text")
    place = lambda key: F.concat_ws("/", F.coalesce(key["doc_id"].cast("string"), F.lit("none")), key["copy"].cast("string"))
    found = simhash.near_duplicates(rows, "key", shingle=3, distance=3)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(place(F.col("doc_id")).alias("place"))
    return rows.select("row", place(F.col("key")).alias("place")).join(kept, "place", "left_semi").dropDuplicates(["place"]).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("line dedup", delete_repeated_passages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
