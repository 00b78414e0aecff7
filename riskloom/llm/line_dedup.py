"""Removal of lines and passages that repeat earlier text, by winnowing over hashes.

Two kinds of fingerprint stand for a text.  Every line of middling length has the
hash of the whole line.  For longer runs, a gram of ``noise_words`` words is hashed
at each word, and out of every run of ``sure_words`` words the gram with the smallest
hash is selected.  Two documents that share such a run always share a selected gram,
so no repeat that long goes unseen, wherever in its lines it begins and ends.

Each fingerprint that occurs again is joined to its first position in the corpus.
A gram's match is extended word by word both ways; for this, short hashes of the
words around the first position travel, not the words.  The later copies are
deleted; what they repeat stays where it came first.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import stored

#: Odd factor of the polynomial that makes one hash of the hashes of several words.
FACTOR = 0x9E3779B97F4A7C15
#: Bytes of a word's hash that a match is extended by.
WORD_BYTES = 2
#: Grams whose windows are compared at once, which bounds the memory for a long text.
BLOCK = 1 << 16
_WORD = re.compile(r"\s*\S+(?:\s+$)?")


def word_hashes(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, object), categorize=False)


def run_hashes(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function of first words and lengths that gives one hash for each run, from the hashes of all words."""
    powers = lambda factor: np.cumprod(np.concatenate((np.ones(1, "u8"), np.full(len(hashes), factor, "u8"))))
    sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(hashes * powers(FACTOR)[:-1], dtype="u8")))
    inverse = powers(pow(FACTOR, -1, 1 << 64))
    return lambda starts, lengths: (sums[starts + lengths] - sums[starts]) * inverse[starts]


def selected_grams(grams: np.ndarray, sizes: np.ndarray, noise_words: int, sure_words: int) -> np.ndarray:
    """First words of the selected grams of several texts, one behind the other, from the hashes of all
    grams and the number of words of each text."""
    window, ends = sure_words - noise_words + 1, np.cumsum(sizes)
    if len(grams) < window:
        return np.zeros(0, "i8")
    views = np.lib.stride_tricks.sliding_window_view(grams, window)[:, ::-1]
    smallest = np.arange(window - 1, len(grams)) - np.concatenate([views[i:i + BLOCK].argmin(axis=1) for i in range(0, len(views), BLOCK)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(ends[owner[:len(views)]] - np.arange(len(views)) >= sure_words)  # windows within one text
    chosen = smallest[inside]
    chosen = chosen[np.diff(chosen, prepend=-1) != 0]
    same = (grams[chosen[1:]] == grams[chosen[:-1]]) & (owner[chosen[1:]] == owner[chosen[:-1]])
    for text in np.unique(owner[chosen[1:][same]]):
        first, stop = ends[text] - sizes[text], ends[text]
        own = _of_round_text(grams[first:stop - noise_words + 1], smallest[first:stop - sure_words + 1] - first)
        chosen = np.concatenate((chosen[owner[chosen] != text], own + first))
    return np.sort(chosen)


def _of_round_text(grams: np.ndarray, smallest: np.ndarray) -> np.ndarray:
    """For text that goes round in circles: its first two rounds, then one gram in every run instead of one at every word."""
    chosen = np.unique(smallest)
    tied = grams[chosen[1:]][grams[chosen[1:]] == grams[chosen[:-1]]]
    spaced = [smallest[0]]
    for i, at in enumerate(smallest):
        if spaced[-1] < i or grams[at] != grams[spaced[-1]]:
            spaced.append(at)
    order = np.argsort(grams, kind="stable")
    early = np.delete(order, np.flatnonzero(grams[order[2:]] == grams[order[:-2]]) + 2)
    return np.union1d(spaced, early[np.isin(grams[early], tied)])


def without_words(text: str, gone: bytearray) -> tuple[str, int]:
    """``text`` without the marked words, and the number of lines that lost any; a line that loses all goes."""
    kept, at, changed = [], 0, 0
    for line in text.split("\n"):
        n = len(line.split())
        lost = gone.count(1, at, at + n)
        changed += lost > 0
        if n == 0 and 0 < at < len(gone) and gone[at - 1] and gone[at]:
            continue
        if lost == 0:
            kept.append(line)
        elif lost < n:
            rest = "".join(word for i, word in enumerate(_WORD.findall(line), at) if not gone[i])
            kept.append(rest.lstrip() if gone[at] else rest)
        at += n
    return "\n".join(kept), changed


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two arrays."""
    n = min(len(a), len(b))
    unlike = np.flatnonzero(a[:n] != b[:n])
    return int(unlike[0]) if len(unlike) else n


def _surroundings(words: Column, asked: Column, noise_words: int, sure_words: int) -> Column:
    """For each fingerprint the hashes of the words before and after it; a whole line has no need of them."""
    reach = WORD_BYTES * (sure_words - noise_words + 1)

    def around(data: bytes, found: dict) -> dict:
        low, high = WORD_BYTES * found["start"], WORD_BYTES * (found["start"] + found["length"])
        far = reach if found["length"] == noise_words else 0
        return {"gram": found["gram"], "before": data[max(0, low - far):low], "after": data[high:high + far]}

    @F.pandas_udf("array<struct<gram: long, before: binary, after: binary>>")
    def cut(all_words: pd.Series, all_asked: pd.Series) -> pd.Series:
        return pd.Series([[around(data, found) for found in own] for data, own in zip(all_words, all_asked)])

    return cut(words, asked)


def _without(text: Column, repeats: Column) -> Column:
    """``text`` without its repeats, and ``removed``, the number of lines that lost words."""

    def clean(text: str, repeats: np.ndarray) -> tuple[str, int]:
        words = word_hashes(text.split()).astype(f"<u{WORD_BYTES}")
        gone = bytearray(len(words))
        for repeat in repeats:
            before, after = (np.frombuffer(repeat[side], words.dtype) for side in ("before", "after"))
            low, high = repeat["start"], repeat["start"] + repeat["length"]
            low, high = low - _shared(words[max(0, low - len(before)):low][::-1], before[::-1]), high + _shared(words[high:high + len(after)], after)
            gone[low:high] = b"\1" * (high - low)
        return without_words(text, gone)

    @F.pandas_udf("text string, removed int")
    def cleaned(texts: pd.Series, all_repeats: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if text is None or repeats is None else clean(text, repeats) for text, repeats in zip(texts, all_repeats)]
        return pd.DataFrame(rows, columns=["text", "removed"])

    return cleaned(text, repeats)


def _fingerprints(noise_words: int, sure_words: int, line_words: int):
    """For ``mapInArrow`` over (id, copy, text): the fingerprints of each text and the short hashes of its ``words``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                lines = [[line.split() for line in (text or "").split("\n")] for text in some.column(2).to_pylist()]
                lengths = np.fromiter(map(len, chain.from_iterable(lines)), "i8")
                sizes = np.array([sum(map(len, own)) for own in lines])
                hashes = word_hashes(list(chain.from_iterable(chain.from_iterable(lines))))
                hashed, ends = run_hashes(hashes), np.cumsum(sizes)
                grams = hashed(np.arange(max(len(hashes) - noise_words + 1, 0)), noise_words)
                selected = selected_grams(grams, sizes, noise_words, sure_words)
                whole = (lengths >= line_words) & (lengths < sure_words)  # grams serve longer lines
                starts = np.concatenate((selected, (np.cumsum(lengths) - lengths)[whole]))
                length = np.concatenate((np.full(len(selected), noise_words), lengths[whole]))
                order = np.argsort(starts, kind="stable")
                starts, length = starts[order], length[order]
                owner = np.searchsorted(ends, starts, side="right")
                rows = pa.StructArray.from_arrays(
                    [pa.array(hashed(starts, length).view("i8")), pa.array((starts - (ends - sizes)[owner]).astype("i4")), pa.array(length.astype("i4"))], ["gram", "start", "length"])
                data, cuts = hashes.astype(f"<u{WORD_BYTES}").tobytes(), (WORD_BYTES * np.concatenate(([0], ends))).tolist()
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.ListArray.from_arrays(np.searchsorted(starts, np.concatenate(([0], ends))).astype("i4"), rows),
                     pa.array([data[i:j] for i, j in zip(cuts, cuts[1:])], pa.binary())], names=["id", "copy", "prints", "words"])

    return found


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         noise_words: int = 25, sure_words: int = 50, line_words: int = 12) -> DataFrame:
    """All rows and columns of ``docs`` with repeats deleted from the text, and ``removed_lines``.

    Every line of ``line_words`` words or more, and every run of ``sure_words`` words
    or more, that occurs earlier, in this document or in one with a smaller id, loses
    its later copy; up to ``noise_words`` words can stay at an end that the first copy
    of the words beside it does not have.  Shorter lines go only inside a longer
    repeat.  Spacing makes no difference.  ``removed_lines`` counts the lines that
    lost words, and takes the place of a column of that name.  A text that repeats
    altogether becomes empty.  Null and empty texts stay as they are, null ids come
    first, and rows with the same id and text count as one.
    """
    names = [c for c in docs.columns if c != "removed_lines"]
    column = lambda name: docs[f"`{name}`"]
    keyed = docs.select(F.struct(*map(column, names)).alias("row"), column(id_col).alias("id"), F.hash(column(text_col)).alias("copy"), column(text_col).alias("text"))
    id_type = keyed.schema["id"].dataType.simpleString()
    prints = stored(keyed.select("id", "copy", "text").mapInArrow(
        _fingerprints(noise_words, sure_words, line_words),
        f"id {id_type}, copy int, prints array<struct<gram: long, start: int, length: int>>, words binary"), "line-prints")

    def joined(table: DataFrame, grouped: DataFrame, how: str) -> DataFrame:
        grouped = grouped.withColumnsRenamed({"id": "own_id", "copy": "own_copy"})
        return table.join(grouped, table.id.eqNullSafe(grouped.own_id) & (table.copy == grouped.own_copy), how)

    found = prints.select("id", "copy", F.inline("prints"))
    first = found.groupBy("gram").agg(F.min(F.struct("id", "copy", "start", "length")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    first = stored(first.select("gram", "first"), "first-prints")
    asked = first.groupBy("first.id", "first.copy").agg(F.collect_list(F.struct("gram", "first.start", "first.length")).alias("asked"))
    sides = joined(prints.select("id", "copy", "words"), asked, "inner").select(F.inline(_surroundings(F.col("words"), F.col("asked"), noise_words, sure_words)))
    sides = stored(sides.dropDuplicates(["gram"]).join(first, "gram"), "print-surroundings")
    later = found.join(sides, "gram").filter(~F.struct("id", "copy", "start", "length").eqNullSafe(F.col("first")))
    repeats = later.groupBy("id", "copy").agg(F.collect_set(F.struct("start", "length", "before", "after")).alias("repeats"))
    text = F.col("row").getField(text_col)  # the shuffle carries each text once
    cleaned = joined(keyed.drop("text"), repeats, "left").select("row", _without(F.when(F.col("repeats").isNotNull(), text), F.col("repeats")).alias("cleaned"))
    return cleaned.select(*((F.coalesce("cleaned.text", text) if c == text_col else F.col("row").getField(c)).alias(c) for c in names),
                          F.col("cleaned.removed").alias("removed_lines"))
