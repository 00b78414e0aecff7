"""Token-id tables in directly addressable codes.

A segment holds the ids of consecutive documents.  Every id is cut into 8-bit
chunks, lowest first.  Level 0 has the first chunk of every id, level 1 the
second chunk of those ids that have one, and so on.  A bitmap beside each level
marks the ids that go on, and a rank directory counts the marks before each block
of the bitmap.  Any single id is read by following its chunks down the levels:
one byte, one bit and one count at each, whatever else the segment holds.

Segments are rows of a Parquet table, so that Spark alone reads and writes them
in any store.  Their order is that of the document ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tokens import documents, ordered_ids, part_offsets

CHUNK_BITS = 8
RANK_BYTES = 64  # bytes of a bitmap that one entry of the rank directory covers
SEGMENT_IDS = 1 << 20


def encode_levels(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Chunks, bitmaps and rank directories of the levels of ``ids``."""
    levels: dict[str, list[bytes]] = {"chunks": [], "goes_on": [], "ranks": []}
    rest = ids.astype("<u4")
    while len(rest):
        levels["chunks"].append((rest & (1 << CHUNK_BITS) - 1).astype("u1").tobytes())
        rest = rest >> CHUNK_BITS
        marks = np.packbits(rest > 0, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(marks), range(0, len(marks), RANK_BYTES), dtype="u4")
        levels["goes_on"].append(marks.tobytes())
        levels["ranks"].append(np.concatenate(([0], np.cumsum(ones)[:-1])).astype("<u4").tobytes())
        rest = rest[rest > 0]
    return levels


def id_at(levels: Mapping[str, list[bytes]], i: int) -> int:
    """The id at position ``i``, without decoding any other."""
    value = 0
    for k, (chunks, marks, ranks) in enumerate(zip(levels["chunks"], levels["goes_on"], levels["ranks"])):
        value |= chunks[i] << CHUNK_BITS * k
        byte, bit = divmod(i, 8)
        if not marks[byte] >> bit & 1:
            break
        block = byte // RANK_BYTES
        before = int.from_bytes(marks[block * RANK_BYTES:byte], "little").bit_count()
        i = int.from_bytes(ranks[4 * block:4 * block + 4], "little") + before + (marks[byte] & (1 << bit) - 1).bit_count()
    return value


def decode_levels(levels: Mapping[str, list[bytes]]) -> np.ndarray:
    """All ids of a segment, from the deepest level up."""
    ids = np.zeros(0, "<u4")
    for chunks, marks in zip(reversed(levels["chunks"]), reversed(levels["goes_on"])):
        upper, ids = ids, np.frombuffer(chunks, "u1").astype("<u4")
        ids[np.unpackbits(np.frombuffer(marks, "u1"), count=len(ids), bitorder="little") > 0] |= upper << CHUNK_BITS
    return ids


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents, each with an end id, and write their segments in ascending id order.

    A null or empty text is its end id alone; null ids come first and repeated
    ids stay separate documents, ordered by text; other columns are ignored.
    """
    ordered = documents(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    id_type = ordered.schema["doc_id"].dataType.simpleString()
    encode, binaries = ordered_ids(tokenizer_path, end_id), pa.list_(pa.binary())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def segment(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            data = table.column("token_ids").to_pylist()
            levels = encode_levels(np.frombuffer(b"".join(data), "<u4"))
            ids, lengths = table.column("doc_id").combine_chunks(), pa.array([len(x) // 4 for x in data], pa.int64())
            one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
            return pa.RecordBatch.from_arrays(
                [table.column("part").combine_chunks()[:1], table.column("part_start").combine_chunks()[:1], one(ids), one(lengths),
                 *(pa.array([levels[k]], binaries) for k in ("chunks", "goes_on", "ranks"))],
                names=["part", "part_start", "doc_ids", "lengths", "chunks", "goes_on", "ranks"])

        held, n = [], 0
        for batch in encode(batches):
            held.append(batch)
            n += batch.column("token_ids").nbytes // 4
            if n >= SEGMENT_IDS:
                yield segment(held)
                held, n = [], 0
        if held:
            yield segment(held)

    ordered.mapInArrow(
        segments, f"part int, part_start long, doc_ids array<{id_type}>, lengths array<long>, chunks array<binary>, goes_on array<binary>, ranks array<binary>"
    ).write.option("compression", "zstd").parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids`` of every document in a table."""
    table = spark.read.parquet(path)
    id_type = table.schema["doc_ids"].dataType.elementType.simpleString()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in (batch.slice(i, 1) for i in range(batch.num_rows))):
            levels = {k: row.column(k)[0].as_py() for k in ("chunks", "goes_on")}
            data, lengths = decode_levels(levels).tobytes(), np.asarray(row.column("lengths")[0].values)
            ends = np.cumsum(lengths)
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [row.column("doc_ids")[0].values, pa.array([row.column("part")[0].as_py()] * n, pa.int32()),
                 pa.array(ends - lengths + row.column("part_start")[0].as_py()), pa.array(lengths),
                 pa.array([data[4 * (e - k):4 * e] for e, k in zip(ends.tolist(), lengths.tolist())], pa.binary())],
                names=["doc_id", "part", "part_start", "n_tokens", "token_ids"])

    rows = table.select("part", "part_start", "doc_ids", "lengths", "chunks", "goes_on").mapInArrow(
        decoded, f"doc_id {id_type}, part int, part_start long, n_tokens long, token_ids binary")
    totals = table.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    # One row of two numbers for each partition that was written.
    return rows.join(F.broadcast(part_offsets(totals)), "part").select(
        "doc_id", (F.col("part_base") + F.col("part_start")).alias("start"), "n_tokens", "token_ids")
