"""Speaker roles of plain-text chat transcripts, and their turns in one format.

Transcripts mark speakers in many ways, or not at all.  A hidden Markov model
reads a transcript line by line: its states are the roles, each once for the
first line of a turn and once for the lines after it.  What it sees of a line is
the marker at its start, its length, whether it asks something, and whether a
blank line stands before it.  All probabilities are counted from transcripts
whose turns are known.  The likeliest path gives the turns, which are then
written in one canonical form.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"
_MARKER = re.compile(r"\s*[\[(<|#*]*\s*([^\W\d_]{1,20})\s*(?:[\])>|*]+\s*:?|[:>-])(?:\s+|$)")


def line_signs(line: str, after_blank: bool) -> tuple[str, ...]:
    """What the model sees of a line, one value for each kind of sign."""
    marker = _MARKER.match(line)
    return (marker[1].lower() if marker else "", str(len(line.split()).bit_length()), str("?" in line[-2:]), str(after_blank))


def signs_of(lines: list[str]) -> list[tuple[str, ...]]:
    return [line_signs(line, i > 0 and not lines[i - 1].strip()) for i, line in enumerate(lines)]


@dataclass(frozen=True)
class TranscriptModel:
    """Log probabilities: of the first state, of each next one, and of each sign's values by state."""

    roles: list[str]
    start: np.ndarray
    follow: np.ndarray
    signs: list[dict[str, np.ndarray]]
    markers: frozenset[str]

    def states(self, lines: list[str]) -> list[int]:
        """The likeliest states by Viterbi; an even state begins a turn."""
        seen = np.array([sum(table.get(value, table[None]) for table, value in zip(self.signs, signs)) for signs in signs_of(lines)])
        back, best = np.zeros(seen.shape, "i2"), self.start + seen[0]
        for i in range(1, len(lines)):
            ways = best[:, None] + self.follow
            back[i] = ways.argmax(0)
            best = ways.max(0) + seen[i]
        path = [int(best.argmax())]
        for i in range(len(lines) - 1, 0, -1):
            path.append(int(back[i, path[-1]]))
        return path[::-1]

    def turns(self, transcript: str | None) -> list[dict[str, str]]:
        if not transcript or not transcript.strip() or not self.roles:
            return []
        lines, found = transcript.strip("\n").split("\n"), []
        for line, state in zip(lines, self.states(lines)):
            if state % 2 == 0 or not found:
                marker = _MARKER.match(line)
                found.append((self.roles[state // 2], []))
                line = line[marker.end():] if marker and marker[1].lower() in self.markers else line
            found[-1][1].append(line)
        return [{"role": role, "text": "\n".join(own).strip()} for role, own in found]

    def parse(self, transcript: Column) -> Column:
        """Array of turns (``role``, ``text`` without its marker); a null or blank transcript has none."""
        model = self

        @F.pandas_udf(TURNS)
        def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([model.turns(x) for x in batch], dtype=object)

        return parsed(transcript.cast("string"))


def render(turns: Column) -> Column:
    """Turns as ``<|role|>``, a line break, the text and ``<|end|>``, one after the other."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>"))), "\n")


def fit(transcripts: DataFrame, turns_col: str = "turns", least_share: float = 0.001) -> TranscriptModel:
    """Count from known turns: ``role`` and the ``text`` as it stands in the transcript, marker included.

    Turns without a role or text are left out.  A sign's value counts on its own
    if ``least_share`` of all lines have it, so that the tables stay small.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str, str]] = Counter()
        for batch in batches:
            for turns in batch.column(0).to_pylist():
                own = [(t["role"], k, line) for t in turns or [] if t and t["role"] and t["text"] is not None for k, line in enumerate(t["text"].split("\n"))]
                states = [f"{role}\n{min(k, 1)}" for role, k, _ in own]
                counts.update(("follow", a, b) for a, b in zip(["", *states], states))
                counts.update((str(n), value, state) for state, signs in zip(states, signs_of([line for *_, line in own])) for n, value in enumerate(signs))
            if len(counts) > 100_000:
                yield _rows(counts)
                counts.clear()
        yield _rows(counts)

    rows = transcripts.select(turns_col).mapInArrow(counted, "kind string, value string, state string, n long").groupBy("kind", "value", "state").agg(F.sum("n").alias("n"))
    lines = rows.filter("kind = 'follow'").agg(F.sum("n")).first()[0] or 0
    totals = rows.groupBy("kind", "value").agg(F.sum("n").alias("all")).filter((F.col("kind") == "follow") | (F.col("all") >= least_share * lines))
    found = rows.join(totals, ["kind", "value"]).select("kind", "value", "state", "n").collect()
    roles = sorted({r.state.split("\n")[0] for r in found})
    number = {f"{role}\n{k}": 2 * i + k for i, role in enumerate(roles) for k in (0, 1)}
    tables: dict[str, dict[str | None, np.ndarray]] = defaultdict(lambda: defaultdict(lambda: np.ones(len(number))))
    for r in found:
        tables[r.kind][r.value][number[r.state]] += r.n
    follow = np.array([tables["follow"][state] for state in ["", *number]])
    for i in range(1, len(number), 2):  # a later line follows only its own turn
        follow[[j for j in range(len(follow)) if j - 1 not in (i - 1, i)], i] = 1e-9
    follow = np.log(follow / follow.sum(1, keepdims=True)) if number else follow
    signs = []
    for kind in range(4):
        own = tables[str(kind)]
        total = sum(own.values()) + np.ones(len(number))
        signs.append({None: -np.log(total), **{value: np.log(n / total) for value, n in own.items()}})
    return TranscriptModel(roles, follow[:1].ravel(), follow[1:], signs, frozenset(v for v in signs[0] if v))


def _rows(counts: Counter) -> pa.RecordBatch:
    kinds, values, states = zip(*counts) if counts else ((), (), ())
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.string()) for x in (kinds, values, states)), pa.array(counts.values(), pa.int64())], names=["kind", "value", "state", "n"])
