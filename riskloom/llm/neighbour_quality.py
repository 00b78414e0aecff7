"""Text quality by the votes of the most similar labelled texts.

A text is a bag of terms: its words, the shapes of its words (runs of capitals,
small letters, digits and each mark), and a term for a word that comes again at
once.  Terms are hashed, weighted by inverse document frequency and reduced to a
few latent dimensions, in which texts of the same make-up lie close together.
Every text is compared with all labelled ones by cosine, block by block, and the
nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERMS = 1 << 12
#: Texts that are compared with all labelled ones at once.
BLOCK = 256
#: Bytes of text that are turned into terms at once.
PART_BYTES = 1 << 20

_ODD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_CAPITAL, _SMALL, _DIGIT = 1, 2, 3


def _classes() -> np.ndarray:
    """Byte to shape: 0 for white space, one value each for capitals, digits and every mark, one for all else."""
    shapes = np.full(256, _SMALL, "u8")
    shapes[33:127] = np.arange(33, 127)
    shapes[ord("A"):ord("Z") + 1], shapes[ord("a"):ord("z") + 1], shapes[ord("0"):ord("9") + 1] = _CAPITAL, _SMALL, _DIGIT
    shapes[[32, *range(9, 14)]] = 0
    return shapes


_SHAPES = _classes()
_POWERS = np.cumprod(np.full(256, _ODD), dtype="u8")


def _hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``values`` that begins at ``starts``."""
    place = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    mixed = np.add.reduceat((values + np.uint64(1)) * _POWERS[place % len(_POWERS)], starts) * _MIX
    return mixed ^ mixed >> np.uint64(32)


def _terms(data: bytes) -> np.ndarray:
    """Term numbers of the words of a text."""
    values = np.frombuffer(data, "u1")
    shapes = _SHAPES[values]
    inside = shapes > 0
    values, shapes = values[inside].astype("u8"), shapes[inside]
    if not len(values):
        return np.zeros(0, "i8")
    first = np.diff(np.flatnonzero(inside), prepend=-2) > 1
    words = _hashes(values, np.flatnonzero(first))
    turns = first | (np.diff(shapes, prepend=0) != 0)
    forms = _hashes(shapes[turns], np.flatnonzero(first[turns])) + np.uint64(1)
    again = np.full(np.count_nonzero(words[1:] == words[:-1]), _MIX)
    return (np.concatenate((words, forms, again)) * _ODD >> np.uint64(64 - 12)).astype("i8")


def term_counts(texts: list[bytes | None]) -> np.ndarray:
    """A row of term counts for each text."""
    counts = np.zeros((len(texts), TERMS), "f4")
    for row, text in enumerate(texts):
        rest = text or b""
        while rest:
            cut = len(rest) if len(rest) <= PART_BYTES else max(rest.rfind(b" ", 0, PART_BYTES), 0) + 1 or PART_BYTES
            counts[row] += np.bincount(_terms(rest[:cut]), minlength=TERMS)
            rest = rest[cut:]
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class NeighbourVotes:
    """Labelled texts as unit ``vectors`` with a ``labels`` entry each, and the way there from term counts."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, text: Column) -> Column:
        """Share of label 1 among the nearest labelled texts, weighted by their similarity.

        A text without words, and one that is like no labelled text, gets the
        share of label 1 among all of them; null if nothing was learned.
        """
        model = self

        @F.pandas_udf("double")
        def votes(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                found = [model.votes(batch.iloc[i:i + BLOCK].tolist()) for i in range(0, len(batch), BLOCK)]
                yield pd.Series(np.concatenate([np.zeros(0), *found]))

        return votes(text.cast("string").cast("binary"))

    def votes(self, texts: list[bytes | None]) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), np.nan)
        cosine = _unit(np.sqrt(term_counts(texts)) @ self.projection) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, 1), 0).astype("f8")
        total = weight.sum(1)
        return np.where(total > 0, (weight * self.labels[nearest]).sum(1) / np.maximum(total, 1e-300), self.labels.mean())


def fit(docs: DataFrame, labels: DataFrame, sample: int = 6000, dimensions: int = 32, neighbours: int = 15) -> NeighbourVotes:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``sample`` labelled texts vote, drawn by a hash of their ids; this
    bounds what every task holds.  The weights of the terms come from all
    documents.  Labels without a value or a document are left out, and an id
    with more than one row counts once.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, seen = 0, np.zeros(TERMS, "i8")
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = term_counts(batch.slice(at, BLOCK).column(0).to_pylist()) > 0
                n, seen = n + len(some), seen + some.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([*range(TERMS), -1]), pa.array([*seen.tolist(), n])], names=["term", "n"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(np.flatnonzero(c), c) for text in batch.column(0).to_pylist() for c in term_counts([text])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t.astype("<u2").tobytes() for t, _ in rows], pa.binary()), pa.array([c[t].tobytes() for t, c in rows], pa.binary()), batch.column(1)],
                names=["terms", "counts", "label"])

    found = dict(texts.select("text").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    weights = np.log((1 + found.get(-1, 0)) / (1 + np.array([found.get(i, 0) for i in range(TERMS)]))).astype("f4") + 1
    drawn = (labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
             .orderBy(F.xxhash64("doc_id", F.lit(13)), "doc_id").limit(sample))
    # ``sample`` rows of two numbers at most, so no text is moved to find the labelled ones.
    known = texts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("d"))
    rows = known.select("d.text", "d.label").mapInArrow(vectors, "terms binary, counts binary, label double").collect()
    counts = np.zeros((len(rows), TERMS), "f4")
    for row, (terms, own, _) in zip(counts, rows):
        row[np.frombuffer(terms, "<u2")] = np.frombuffer(own, "f4")
    scaled = _unit(np.sqrt(counts) * weights)
    axes = _main_axes(scaled, dimensions) if len(rows) else np.zeros((TERMS, dimensions), "f4")
    return NeighbourVotes(weights[:, None] * axes, _unit(scaled @ axes), np.array([r.label for r in rows]), neighbours)


def _main_axes(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors, by power iterations from a fixed start."""
    basis = np.random.default_rng(13).standard_normal((rows.shape[1], dimensions + 16)).astype("f4")
    for _ in range(5):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    turns = np.linalg.svd(rows @ basis, full_matrices=False)[2]
    return (basis @ turns.T)[:, :dimensions]
