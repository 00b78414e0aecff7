"""Language identification by the nearest of several centroids per language.

A text becomes a vector of letter n-gram counts (one to three letters, hashed),
weighted by inverse document frequency and scaled to length one.  Each language
has several centroids, found by clustering its labelled texts, so that it may
have more than one style.  The closest centroid by cosine names the language;
a text further from it than nearly all texts it was made from is not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
UNKNOWN = "und"
#: Letters that are turned into n-grams at once; a longer text is added up in parts.
PART_CHARS = 1 << 18
_MIX = np.uint32(2654435761)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to lower-case letter, 0 for everything that is no letter."""
    chars = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in chars), "u4", 0x110000)


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """A row of hashed n-gram counts for each text; n-grams centre on a letter."""
    counts = np.zeros((len(texts), BUCKETS), "f4")
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), PART_CHARS):
            part = text[max(0, at - 1):at + PART_CHARS + 1]
            letters = _letters()[np.frombuffer(part.encode("utf-32-le", "replace"), "<u4")]
            padded = np.concatenate((letters[:0] if at else [0], letters, [0] * (at + PART_CHARS >= len(text)))).astype("u4")
            left, centre, right = padded[:-2], padded[1:-1], padded[2:]
            found = centre > 0
            left, centre, right = left[found], centre[found], right[found]
            two = (left * _MIX ^ centre) * _MIX
            hashes = np.concatenate((centre * _MIX, two + np.uint32(1), (two ^ right) * _MIX + np.uint32(2)))
            counts[row] += np.bincount(hashes >> np.uint32(32 - 13), minlength=BUCKETS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means from far-apart starting points."""
    centres = _unit(vectors.mean(0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack((centres, vectors[(vectors @ centres.T).max(1).argmin()]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        centres = _unit(np.vstack([vectors[nearest == j].mean(0) if (nearest == j).any() else centres[j] for j in range(len(centres))]))
    return centres


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` and ``least`` (smallest accepted cosine) have an entry for each row of ``centroids``."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Struct of ``language`` (the nearest), ``score`` (its cosine, 0 to 1) and ``accepted``.

        A text that is null or has no letters, and any text if nothing was
        learned, is ``und`` with score 0 and not accepted.
        """
        model = self

        @F.pandas_udf("language string, score double, accepted boolean")
        def nearest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in texts:
                found = [model.nearest(batch.iloc[i:i + 200].tolist()) for i in range(0, max(1, len(batch)), 200)]
                yield pd.concat(found, ignore_index=True)

        return nearest(text.cast("string"))

    def nearest(self, texts: list[str | None]) -> pd.DataFrame:
        counts = ngram_counts(texts)
        known = counts.any(1) & bool(self.languages)
        if not known.any():
            return pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        cosine = _unit(np.sqrt(counts) * self.weights) @ self.centroids.T
        best = cosine.argmax(1)
        score = np.where(known, np.clip(cosine.max(1), 0, 1), 0).astype("f8")
        return pd.DataFrame({"language": [self.languages[j] if k else UNKNOWN for j, k in zip(best, known)],
                             "score": score, "accepted": known & (score >= self.least[best])})


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", centroids: int = 4, sample: int = 2000) -> LanguageModel:
    """Learn from labelled texts; rows without a label or a letter are left out.

    Document frequencies cover every labelled text.  Centroids are fitted on
    about ``sample`` texts of each language, which bounds the largest group.
    """
    known = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, seen = 0, np.zeros(BUCKETS, "i8")
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = ngram_counts(batch.slice(at, 200).column(0).to_pylist()) > 0
                texts, seen = texts + int(some.any(1).sum()), seen + some.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array([*range(BUCKETS), -1]), pa.array([*seen.tolist(), texts])], names=["bucket", "n"])

    found = dict(known.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect())
    weights = np.log((1 + found.get(-1, 0)) / (1 + np.array([found.get(i, 0) for i in range(BUCKETS)]))).astype("f4") + 1

    def group(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.vstack([np.zeros((0, BUCKETS), "f4"), *(np.sqrt(ngram_counts(rows.text.iloc[i:i + 200].tolist())) for i in range(0, len(rows), 200))])
        vectors = _unit(vectors[vectors.any(1)] * weights)
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centres = _cluster(vectors, centroids)
        nearest, cosine = (vectors @ centres.T).argmax(1), (vectors @ centres.T).max(1)
        least = [float(np.quantile(cosine[nearest == j], 0.005)) if (nearest == j).any() else 1.0 for j in range(len(centres))]
        return pd.DataFrame({"lang": rows.lang.iloc[0], "centroid": list(centres), "least": least})

    share = {r["lang"]: sample / r["count"] for r in known.groupBy("lang").count().collect()}
    rows = []
    if share:
        drawn = F.rand(11) < F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]
        rows = known.filter(drawn).groupBy("lang").applyInPandas(group, "lang string, centroid array<float>, least double").orderBy("lang", "least").collect()
    return LanguageModel([r.lang for r in rows], np.array([r.centroid for r in rows], "f4").reshape(-1, BUCKETS), np.array([r.least for r in rows]), weights)
