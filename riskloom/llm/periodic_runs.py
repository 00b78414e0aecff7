"""Words that go round in circles: stretches of a text that repeat with a short period.

A text is read word by word.  For every power of two ``b``, each completed block
of ``b`` words has a catcher.  It compares its block with the last ``b`` words
read so far, for as long as they lie ``b`` to ``2 b - 1`` words further on, so that
every new word moves exactly one comparison of each size along.  Equal words at a
distance ``q`` are a piece of a square with period ``q``.  Squares that catchers of
neighbouring blocks report for the same period are merged into a run, whose ends
are found by halving steps.

A run with four periods or more holds two whole blocks of its size, so two
reports in a row start every run, and chance repeats give none.  Blocks are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run has this many words at least, and this many times its period.
MIN_WORDS = 6
MIN_PERIODS = 4

_LEFT, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class _Values:
    """An array that grows at its end."""

    def __init__(self, dtype: str):
        self._room, self.n = np.empty(64, dtype), 0

    def extend(self, values: np.ndarray) -> None:
        if self.n + len(values) > len(self._room):
            self._room = np.concatenate((self._room[:self.n], np.empty(self.n + 2 * len(values), self._room.dtype)))
        self._room[self.n:self.n + len(values)] = values
        self.n += len(values)

    @property
    def all(self) -> np.ndarray:
        return self._room[:self.n]


class SquareCatchers:
    """Finds runs in a growing sequence of words, given as 64-bit values.

    ``append`` takes any number of new words; how a text is cut makes no difference.
    """

    def __init__(self) -> None:
        self._names: list[_Values] = [_Values("u8")]  # per size: a value for the block that begins at each word
        self._caught: list[_Values] = []  # per size: whether it equals the block of its catcher

    def append(self, words: np.ndarray) -> None:
        self._names[0].extend(words)
        n = self._names[0].n
        for level in range(n.bit_length()):
            size = 1 << level
            if MIN_PERIODS * size > n:
                break
            if level == len(self._caught):
                self._caught.append(_Values("?"))
                if level:
                    self._names.append(_Values("u8"))
            names, caught = self._names[level], self._caught[level]
            if level:
                halves = self._names[level - 1].all[names.n:]
                joined = (halves[:-size // 2] * _LEFT + halves[size // 2:]) * _MIX
                names.extend(joined ^ joined >> np.uint64(31))
            starts = np.arange(caught.n, names.n)
            catchers = (starts // size - 1) * size
            caught.extend((names.all[starts] == names.all[catchers]) & (catchers >= 0))

    def runs(self) -> np.ndarray:
        """``start``, ``length`` and smallest ``period`` of every run so far, by start and period."""
        found = np.zeros((0, 3), "i8")
        for level, caught in enumerate(self._caught):
            size, hit = 1 << level, caught.all
            pairs = np.flatnonzero(hit[:-size] & hit[size:])
            if not len(pairs):
                continue
            # Reports in a row have the same place within their blocks; the first and the last of each row count.
            before = np.where(pairs >= size, hit[pairs - size], False)
            after = np.where(pairs + 2 * size < len(hit), hit[np.minimum(pairs + 2 * size, len(hit) - 1)], False)
            first, last = (p[np.lexsort((p, p % size))] for p in (pairs[~before], pairs[~after] + size))
            start = (first // size - 1) * size
            period, end = first - start, (last // size) * size
            own = ~_inside(found, start, start + size + period)  # else a multiple of a shorter period
            start, end = self._widened(level, start[own], end[own], period[own])
            length = end + period[own] - start
            long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period[own])
            found = np.vstack((found, np.column_stack((start, length, period[own]))[long]))
        return found[np.lexsort((found[:, 2], found[:, 0]))]

    def _widened(self, level: int, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Moves both ends of stretches that equal the words a period later as far out as they go."""
        n = self._names[0].n
        for k in reversed(range(level)):
            names, step = self._names[k].all, 1 << k
            left = np.maximum(start - step, 0)
            start = np.where((start >= step) & (names[left] == names[left + period]), left, start)
            right = np.minimum(end, n - step - period)
            end = np.where((end == right) & (names[right] == names[right + period]), end + step, end)
        return start, end


def _inside(runs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether a stretch lies within one of ``runs``."""
    if not len(runs):
        return np.zeros(len(start), bool)
    runs = runs[np.argsort(runs[:, 0])]
    reach = np.maximum.accumulate(runs[:, 0] + runs[:, 1])
    at = np.searchsorted(runs[:, 0], start, "right") - 1
    return (at >= 0) & (reach[at] >= end)


def runs_of(words: list[bytes]) -> np.ndarray:
    catchers = SquareCatchers()
    catchers.append(np.fromiter(map(hash, words), "i8", len(words)).view("u8"))
    return catchers.runs()


def repeated_once(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` with only the first period of every run."""
    edges = np.zeros(len(words) + 1, "i8")
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def find_runs(text: Column) -> Column:
    """Struct of ``runs`` (start, length and period in words, numbered from 0) and ``collapsed``.

    Words lie between ASCII white space.  ``collapsed`` has the words of the text
    with one space between them and only the first period of every run.  A null
    or empty text has no runs and an empty ``collapsed``.
    """

    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            counts, runs, collapsed = [0], [np.zeros((0, 3), "i8")], []
            for value in batch.cast(pa.binary()):
                words = (value.as_py() or b"").split()
                own = runs_of(words)
                counts.append(len(own))
                runs.append(own)
                collapsed.append(b" ".join(repeated_once(words, own) if len(own) else words))
            fields = pa.StructArray.from_arrays([pa.array(c) for c in np.vstack(runs).T], ["start", "length", "period"])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(np.cumsum(counts, dtype="i4"), fields), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["runs", "collapsed"])

    return found(F.coalesce(text.cast("string"), F.lit("")))
