"""Token ids of whole texts, with repeated words encoded once per worker.

Byte-level and word-level BPE tokenizers never merge a visible character with a
space after it.  A text is therefore cut at such spaces, and each distinct piece
is encoded once and remembered.  Pieces with marks, digits or a line end beside a
word are put together from parts, so that the word is not encoded again.  Ids are little-endian unsigned
32-bit integers in a binary column, the usual layout of token files, so that a
slice of ids is a ``substring`` and a checksum is a ``crc32`` of the column.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ID_BYTES = 4
#: A worker forgets its pieces after this many characters, which bounds its memory.
REMEMBERED_CHARS = 12_000_000

#: Rows whose ids are held at once.
BATCH_ROWS = 2000

_CUT = re.compile(r"(?<=\S)(?= )")
#: Latin letters that stay single letters in lower case.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]+"
_WORD = re.compile(f" {_LETTERS}")
#: Runs that every tokenizer here keeps apart; apostrophes are left out for their contractions.
_PART = re.compile(rf"{_LETTERS}|[0-9]+|[!-&(-/:-@[-`{{-~]+|\n")


class PieceCache:
    """Encodes texts piece by piece; ``encode_new`` gets the pieces not seen before.

    Nearly all pieces are a space and a word.  They are kept under the word alone,
    which is what a plain split at spaces gives; other pieces have a space in
    front of their key.  Arrow finds the distinct words of the texts that are encoded
    together and puts the ids in the order of the text.
    """

    def __init__(self, encode_new: Callable[[list[str]], Iterable[bytes]]):
        self._encode_new = encode_new
        self._known: dict[str, bytes] = {}
        self._chars = 0

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        if self._chars > REMEMBERED_CHARS:
            self._known, self._chars = {}, 0
        texts = [text or "" for text in texts]
        # A text with wider spaces is all head: its pieces are cut one by one.
        heads = [[f" {piece}" for piece in (_CUT.split(text) if "  " in text else [text.partition(" ")[0]])] for text in texts]
        split = pc.split_pattern(pa.array(["" if "  " in text else text for text in texts], pa.large_string()), " ")
        words, starts = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(chain(distinct, chain.from_iterable(heads)))
        ids = [*map(self._known.__getitem__, distinct), *(b"".join(map(self._known.__getitem__, head)) for head in heads)]
        order = words.indices.to_numpy().copy()
        order[starts[:-1]] = len(distinct) + np.arange(len(texts))
        laid = pa.array(ids, pa.large_binary()).take(pa.array(order))
        data, ends = memoryview(laid.buffers()[2] or b""), np.frombuffer(laid.buffers()[1], "i8")[starts].tolist()
        return [bytes(data[i:j]) for i, j in zip(ends, ends[1:])]

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]

    def _learn(self, keys: Iterable[str]) -> None:
        new = [key for key in dict.fromkeys(keys) if key not in self._known]
        parts = {key: _parts(key) for key in new if not key.isalpha()}
        wanted = chain((key for key in new if key not in parts), chain.from_iterable(parts.values()))
        unseen = [part for part in dict.fromkeys(wanted) if part not in self._known]
        self._known.update(zip(unseen, self._encode_new([k[1:] if k[:1] == " " else f" {k}" for k in unseen])))
        self._known.update((key, b"".join(map(self._known.__getitem__, own))) for key, own in parts.items())
        self._chars += sum(map(len, new)) + sum(map(len, unseen))


def _parts(key: str) -> list[str]:
    """Keys of the parts that a piece can be put together from; the key itself if there are none."""
    spaced = key[:1] != " "
    first, *others = _PART.findall(key) or [""]
    if not others or "\n\n" in key or len(first) + sum(map(len, others)) + (not spaced) != len(key):
        return [key]
    return [first if spaced else f" {first}", *(f" {part}" for part in others)]


def little_endian(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, "<u4").tobytes()


def _encoder(tokenizer: Tokenizer, together: int = 500) -> Callable[[list[str]], list[bytes]]:
    """Encodes many words as one text, which the tokenizer itself takes apart again."""

    def encode(pieces: list[str]) -> list[bytes]:
        found: dict[str, bytes] = {}
        words = [p for p in pieces if _WORD.fullmatch(p)]
        groups = [words[i:i + together] for i in range(0, len(words), together)]
        for group, encoded in zip(groups, tokenizer.encode_batch(["".join(group) for group in groups], add_special_tokens=False)):
            data = little_endian(encoded.ids)
            ends = (ID_BYTES * (np.flatnonzero(np.diff(encoded.word_ids, append=-1)) + 1)).tolist()
            if len(ends) == len(group):
                found.update((word, data[start:end]) for word, start, end in zip(group, [0, *ends], ends))
        alone = [p for p in pieces if p not in found]
        found.update((p, little_endian(e.ids)) for p, e in zip(alone, tokenizer.encode_batch_fast(alone, add_special_tokens=False)))
        return [found[p] for p in pieces]

    return encode


@lru_cache(maxsize=2)
def tokenizer_cache(path: str) -> PieceCache:
    """A cache over a ``tokenizers`` JSON file; special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return PieceCache(_encoder(tokenizer))


def n_tokens(token_ids: Column) -> Column:
    return (F.octet_length(token_ids) / ID_BYTES).cast("long")


ORDERED_IDS = "token_ids binary, part int, part_start long"


def ordered_ids(tokenizer_path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (doc_id, text): ``doc_id``, its ``token_ids`` with the end id,
    and where they lie: ``part`` (the partition) and ``part_start`` (ids before it there)."""
    end = np.asarray([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, start = tokenizer_cache(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(at, BATCH_ROWS)
                ids = [x + end for x in cache.encode_all(some.column(1).to_pylist())]
                ends = start + np.cumsum([len(x) // ID_BYTES for x in ids], dtype="i8")
                starts = np.concatenate(([start], ends[:-1]))
                start = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()), pa.array(starts)],
                    names=["doc_id", "token_ids", "part", "part_start"])

    return encode


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def part_offsets(totals: DataFrame) -> DataFrame:
    """``part`` and ``part_base``, the ids in all parts before it, from ``part`` and ``n``.

    There is one small row for each partition, so one task can add them up.
    """
    totals = totals.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_base"))
