"""Byte-level BPE encoding and decoding as a tree of joins.

Greedy BPE has a local test: a sequence of tokens is the encoding of its bytes
if and only if every two neighbours, encoded together, stay as they are.  So two
encodings can be joined by looking at their border alone.  ``join`` re-encodes a
window around the border and widens it until its outer neighbours pass the test;
all tokens outside are then final.  Long pieces are halved down to short leaves
and joined back up the tree.  Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.tokens import BATCH_ROWS, PieceCache, little_endian

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 16
LEAF_IDS = 4096


class ByteBpe:
    """Encoder and decoder over ranks (token bytes to id; low ids merge first)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks, self._split = ranks, regex.compile(pattern)
        self._bytes = {i: b for b, i in ranks.items()}
        self._stays = lru_cache(maxsize=200_000)(self._stay_apart)

    def encode(self, text: str) -> list[int]:
        return [i for piece in self._split.findall(text) for i in self.encode_piece(piece.encode())]

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self._ranks.get(piece)
        return [whole] if whole is not None else self._tree(piece)

    def _tree(self, piece: bytes) -> list[int]:
        if len(piece) <= LEAF_BYTES:
            return self._merge(piece)
        half = len(piece) // 2
        return self.join(self._tree(piece[:half]), self._tree(piece[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of the bytes of two encodings; associative, with [] as its unit."""
        if not left or not right or self._stays(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            i, j = max(0, len(left) - width), min(len(right), width)
            middle = self._merge(self.decode(left[i:] + right[:j]))
            if (i == 0 or self._stays(left[i - 1], middle[0])) and (j == len(right) or self._stays(middle[-1], right[j])):
                return left[:i] + middle + right[j:]
            width *= 2

    def _stay_apart(self, a: int, b: int) -> bool:
        return self._merge(self._bytes[a] + self._bytes[b]) == [a, b]

    def _merge(self, piece: bytes) -> list[int]:
        """Greedy merging: the lowest rank first, the leftmost of equals."""
        ranks, n = self._ranks, len(piece)
        end = list(range(1, n + 1))  # end[i]: where the part that starts at i ends; 0 once it is merged away
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(piece[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (p := before[i]) >= 0 and (r := ranks.get(piece[p:stop])) is not None:
                heapq.heappush(heap, (r, p, stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:end[i]]])
            i = end[i]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF_IDS:
            return b"".join(map(self._bytes.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a text file with a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _coder(path: str) -> tuple[ByteBpe, PieceCache]:
    bpe = ByteBpe(read_ranks(path))
    return bpe, PieceCache(lambda new: (little_endian(bpe.encode(piece)) for piece in new))


def encode(text: Column, ranks_path: str) -> Column:
    """``array<int>`` of the token ids of a text; a null or empty text has none."""

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        _, cache = _coder(ranks_path)
        for batch in texts:
            ids = (x for i in range(0, len(batch), BATCH_ROWS) for x in cache.encode_all(batch.iloc[i:i + BATCH_ROWS].tolist()))
            yield pd.Series([np.frombuffer(x, "<i4") for x in ids], index=batch.index, dtype=object)

    return ids(text.cast("string"))


def decode(token_ids: Column, ranks_path: str) -> Column:
    """The bytes that the ids stand for; null ids give null."""

    @F.pandas_udf("binary")
    def data(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe, _ = _coder(ranks_path)
        for batch in ids:
            yield pd.Series([None if x is None else bpe.decode(x.tolist()) for x in batch], dtype=object)

    return data(token_ids)


def encode_and_decode(text: Column, ranks_path: str) -> Column:
    """Struct of the ``ids`` of a text and the ``data`` that they decode to, in one pass with one copy of the ranks."""

    @F.arrow_udf("struct<ids:array<int>,data:binary>")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe, cache = _coder(ranks_path)
        for batch in texts:
            ids = [np.frombuffer(x, "<i4") for i in range(0, len(batch), BATCH_ROWS) for x in cache.encode_all(batch[i:i + BATCH_ROWS].to_pylist())]
            ends = np.cumsum([0, *map(len, ids)], dtype="i4")
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, "<i4"), *ids])))
            yield pa.StructArray.from_arrays([lists, pa.array([bpe.decode(x.tolist()) for x in ids], pa.binary())], ["ids", "data"])

    return both(F.coalesce(text.cast("string"), F.lit("")))
