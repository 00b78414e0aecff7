"""Packing of documents into training sequences by concatenation and cutting.

All documents, each with an end id, form one long stream of ids.  The first
pass encodes them once, in place, and counts the ids before each document in its
partition; prefix sums over the partitions' totals turn these counts into
offsets in the stream.  The second pass cuts the stream into fixed windows.  A
document that lies across a window's edge leaves one piece on each side, marked
as a boundary record.  Only the last window can be shorter than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import stored
from riskloom.llm.tokens import ID_BYTES, ORDERED_IDS, documents, n_tokens, ordered_ids, part_offsets


def pack(docs: DataFrame, tokenizer_path: str, sequence_length: int = 4096, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``token_ids`` (the piece), ``doc_tokens``, ``sequence_id``, ``offset`` (in
    the sequence) and ``boundary`` (the document goes on in another sequence).
    A null or empty text is its end id alone; repeated ids and rows are packed
    as separate documents; other columns are ignored; no rows give no pieces.
    """
    source = documents(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()
    encoded = stored(source.mapInArrow(ordered_ids(tokenizer_path, end_id), f"doc_id {id_type}, {ORDERED_IDS}"), "packed-ids")
    offsets = part_offsets(encoded.select("part", n_tokens(F.col("token_ids")).alias("n")))
    # One row of two numbers for each partition of the stored table.
    placed = encoded.join(F.broadcast(offsets), "part").select(
        "doc_id", "token_ids", n_tokens(F.col("token_ids")).alias("doc_tokens"),
        (F.col("part_base") + F.col("part_start")).alias("position"))
    first = F.floor(F.col("position") / sequence_length)
    last = F.floor((F.col("position") + F.col("doc_tokens") - 1) / sequence_length)

    def piece(sequence):
        start = F.greatest(sequence * sequence_length - F.col("position"), F.lit(0))
        end = F.least((sequence + 1) * sequence_length - F.col("position"), F.col("doc_tokens"))
        ids = F.substring(F.col("token_ids"), (start * ID_BYTES + 1).cast("int"), ((end - start) * ID_BYTES).cast("int"))
        return F.struct(start.alias("start"), (end - start).alias("length"), ids.alias("token_ids"), sequence.alias("sequence_id"))

    pieces = placed.select("doc_id", "position", "doc_tokens", F.explode(F.transform(F.sequence(first, last), piece)).alias("p"))
    return pieces.select(
        "doc_id", "p.start", "p.length", "p.token_ids", "doc_tokens", "p.sequence_id",
        (F.col("position") + F.col("p.start") - F.col("p.sequence_id") * sequence_length).alias("offset"),
        (F.col("p.length") < F.col("doc_tokens")).alias("boundary"))
