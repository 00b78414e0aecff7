"""Toxicity by a support vector machine over a string subsequence kernel.

Two words are alike if they share letters in the same order, three at a time,
with gaps allowed: every gap makes a match count less, and characters that are no
letters are always gaps.  So ``i-d-i*o.t`` is still close to its plain form.
Letters that stand alone in a row are read as one word.

The machine learns which words set toxic sentences apart.  Every word of the
labelled sentences counts by how many of each kind it occurs in, and is described
by its kernel values with a set of landmark words (the Nyström method).  The
finished machine is a weighted sum over landmarks; since the kernel is a product
of subsequence weights, that sum is kept as one weight per subsequence, which
gives the same values at any number of landmarks.

A document is judged by its worst word and by how many bad ones it has for its
length, through a logistic curve fitted on labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODES = 64
GAP_WEIGHT = 0.6
#: Offsets of the second and third letter; the widest spans five characters.
PATTERNS = [(i, j) for j in range(2, 5) for i in range(1, j)]
SENTENCE_END = re.compile(r"[.!?\n]+")
_ALONE = re.compile(r"(?<!\S)(\w)[ .*_-](?=\w(?!\w))")


@lru_cache(maxsize=1)
def _codes() -> np.ndarray:
    """Code point to a letter's code: a to z have their own, others share the rest; 0 is no letter."""
    letters = ((c.lower()[0] if c.isalpha() else "") for c in map(chr, range(0x110000)))
    return np.fromiter((0 if not c else ord(c) - 96 if "a" <= c <= "z" else 27 + ord(c) % (CODES - 27) for c in letters), "i8", 0x110000)


def words_of(text: str | None) -> list[str]:
    return _ALONE.sub(r"\1", text.lower()).split() if text else []


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence number and weight; the squared weights of a word add up to 1."""
    codes = _codes()[np.frombuffer("\0\0\0\0".join([*words, ""]).encode("utf-32-le", "replace"), "<u4")]
    owner = np.repeat(np.arange(len(words)), [len(w) + 4 for w in words])
    n = max(0, len(codes) - 4)
    found = []
    for i, j in PATTERNS:
        first, second, third = codes[:n], codes[i:n + i], codes[j:n + j]
        at = np.flatnonzero((first > 0) & (second > 0) & (third > 0))
        found.append((owner[at], (first[at] * CODES + second[at]) * CODES + third[at], np.full(len(at), GAP_WEIGHT ** (j - 2))))
    owner, feature, weight = map(np.concatenate, zip(*found))
    return owner, feature, weight / np.sqrt(np.bincount(owner, weight * weight, len(words)))[owner]


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    owner, feature, weight = subsequences(landmarks)
    used, column = np.unique(feature, return_inverse=True)
    table = np.zeros((len(used) + 1, len(landmarks)), "f4")  # the last row is for all other subsequences
    np.add.at(table, (column, owner), weight)
    place = np.full(CODES**3, len(used))
    place[used] = np.arange(len(used))
    values = np.zeros((len(words), len(landmarks)), "f4")
    for at in range(0, len(words), 500):
        owner, feature, weight = subsequences(words[at:at + 500])
        order = np.argsort(owner, kind="stable")
        owner, rows = owner[order], table[place[feature[order]]] * weight[order, None].astype("f4")
        if len(owner):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            values[at + owner[starts]] = np.add.reduceat(rows, starts)
    return values


def train_machine(words: list[str], toxic: np.ndarray, clean: np.ndarray, landmarks: int, penalty: float = 1.0, rounds: int = 10) -> tuple[np.ndarray, float]:
    """Weight of every subsequence, and the offset, from the number of toxic and clean sentences of each word."""
    share = toxic.sum() / max(1, toxic.sum() + clean.sum())
    evidence = (toxic - share * (toxic + clean)) / np.sqrt(share * (1 - share) * (toxic + clean) + 1)
    order = np.argsort(-evidence, kind="stable")
    chosen = [words[i] for i in dict.fromkeys([*order[:2 * landmarks // 3], *order[:: max(1, len(order) // (landmarks // 3))]])]
    values, vectors = np.linalg.eigh(kernel(chosen, chosen).astype("f8"))
    whiten = vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    x = np.hstack((kernel(words, chosen) @ whiten.astype("f4"), np.ones((len(words), 1), "f4")))
    # Each word stands for its sentences of both kinds; squared hinge loss, Newton steps on those within the margin.
    toxic, clean = np.sqrt(toxic), np.sqrt(clean)
    v = np.zeros(x.shape[1])
    for _ in range(rounds):
        value = x @ v
        yes, no = toxic * (value < 1), clean * (value > -1)
        square = penalty * np.eye(len(v))
        for at in range(0, len(x), 4000):
            part = x[at:at + 4000]
            square += (part * (yes + no)[at:at + 4000, None].astype("f4")).T @ part
        v = np.linalg.solve(square, x.T @ (yes - no))
    owner, feature, strength = subsequences(chosen)
    return np.bincount(feature, strength * (whiten @ v[:-1])[owner], CODES**3), float(v[-1])


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps; the last column of ``x`` is constant."""
    v = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ v, -30, 30)))
        v += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(v)), x.T @ (y - p) - penalty * v)
    return v


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    offset: float
    curve: np.ndarray

    def signs(self, texts: list[str | None]) -> np.ndarray:
        """For each text: the worst word's value, bad words, their number by length, and 1."""
        split = [words_of(t) for t in texts]
        lengths = np.array([len(w) for w in split])
        coded = pa.array([w for words in split for w in words], pa.string()).dictionary_encode()
        words = coded.dictionary.to_pylist()
        owner, feature, weight = subsequences(words) if words else (np.zeros(0, int),) * 3
        value = (np.bincount(owner, self.weights[feature] * weight, len(words)) + self.offset)[coded.indices.to_numpy()] if words else np.zeros(0)
        text = np.repeat(np.arange(len(texts)), lengths)
        worst = np.full(len(texts), -1.0)
        np.maximum.at(worst, text, value)
        bad = np.bincount(text, np.clip(value, 0, 1), len(texts))
        return np.column_stack((worst, np.log1p(bad), np.sqrt(bad / np.maximum(lengths, 1)), np.log1p(lengths), np.ones(len(texts))))

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that a text is toxic; a null or empty text has the score of one without bad words."""
        model = self

        @F.pandas_udf("double")
        def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                signs = [model.signs(batch.iloc[i:i + 250].tolist()) for i in range(0, len(batch), 250)]
                yield pd.Series(1 / (1 + np.exp(-np.clip(np.vstack([np.zeros((0, len(model.curve))), *signs]) @ model.curve, -30, 30))))

        return scored(text.cast("string"))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample: int = 20_000, words: int = 30_000, landmarks: int = 256) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) and 0; rows with a null text or label are left out.

    If there are more than ``sample`` labelled texts, about so many are drawn; the
    machine learns from the ``words`` that most of their sentences have.
    Without texts of both kinds every score is the share of toxic ones.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("label")).dropna()
    drawn = rows.filter(F.rand(5) < sample / max(1, rows.count()))

    def sentence_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = [w for sentence in SENTENCE_END.split(text) for w in set(words_of(sentence)) if len(w) > 2]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([label] * len(words), pa.int32())], names=["word", "label"])

    counts = drawn.mapInArrow(sentence_words, "word string, label int").groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    seen = counts.orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").limit(words).toPandas()
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1 or seen.empty:
        return ToxicityModel(np.zeros(CODES**3), -1.0, np.array([0, 0, 0, 0, np.log((share + 1e-6) / (1 - share + 1e-6))]))
    weights, offset = train_machine(seen.word.tolist(), seen.toxic.to_numpy("f8"), seen.clean.to_numpy("f8"), landmarks)
    model = ToxicityModel(weights, offset, np.zeros(5))

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                some = batch.slice(at, 250)
                yield pa.RecordBatch.from_arrays([pa.array(list(model.signs(some.column(0).to_pylist())), pa.list_(pa.float64())), some.column(1)], names=["signs", "label"])

    judged = drawn.mapInArrow(signs, "signs array<double>, label int").toPandas()
    return ToxicityModel(weights, offset, fit_curve(np.vstack(judged.signs), judged.label.to_numpy("f8")))
