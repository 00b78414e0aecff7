"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of a
document's word shingles.  Documents whose fingerprints differ in few bits are
linked, and everything that links reach is one component.

The search groups correlated bits into parts and gives each part a threshold of
its own.  If the thresholds plus one add up to the largest distance plus one, two
fingerprints within that distance are within the threshold in at least one part.
A dynamic program picks the thresholds (a part may also be skipped) with the
fewest estimated keys and candidates.  For a threshold of t, a fingerprint is
filed under its part with every choice of t bits blanked out.

Equal fingerprints are merged before the search.  Each key's fingerprints are
searched like a graph: what is found leaves the rest, so a group of n gives fewer
than n links.  A key with very many fingerprints is split into blocks, and every
two blocks meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import stored
from riskloom.operators.components import components

BITS = 64
HASH_SEED = 42
#: Fingerprints of one key that meet in one task; a larger key is split into blocks.
BLOCK = 4096


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of a text: ASCII letters in lower case, words between ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8") for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""

    @F.pandas_udf("long")
    def value(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.fromiter((fingerprint_of(x, shingle) for x in batch), "u8", len(batch)).view("i8"))

    return value(text.cast("string"))


def bit_counts(fingerprints: DataFrame) -> np.ndarray:
    """How often each two bits are set together, over all rows."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view("u1").reshape(-1, 8), axis=1, bitorder="little").astype("f4")
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS)), pa.array(total.ravel())], names=["cell", "n"])

    counts = dict(fingerprints.select("fingerprint").mapInArrow(together, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect())
    return np.array([counts.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS)


def bit_parts(together: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Bits dealt into parts of like size, each with the bits that correlate most."""
    share = together / max(rows, 1)
    alone = np.diag(share)
    spread = np.sqrt(np.maximum(alone * (1 - alone), 1e-9))
    correlation = np.abs(share - np.outer(alone, alone)) / np.outer(spread, spread)
    left, found = list(range(BITS)), []
    for k in range(parts):
        part = [left.pop(0)]
        while len(part) < (BITS - sum(map(len, found))) / (parts - k) and left:
            part.append(left.pop(int(np.argmax(correlation[np.ix_(part, left)].sum(0)))))
        found.append(sorted(part))
    return found


def thresholds(parts: list[list[int]], share: np.ndarray, rows: int, distance: int) -> tuple[float, list[int]]:
    """The cheapest threshold of each part (-1: not searched), and the estimated cost."""

    def cost(part: list[int], t: int) -> float:
        if t < 0:
            return 0.0
        apart = np.array([1.0])  # of two random fingerprints: the chance of 0, 1, ... differing bits
        for b in part:
            differs = 2 * share[b] * (1 - share[b])
            apart = np.convolve(apart, [1 - differs, differs])
        return rows * math.comb(len(part), t) + rows * rows / 2 * apart[:t + 1].sum()

    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in parts:
        best = {used: min((c + cost(part, used - before - 1), [*chosen, used - before - 1]) for before, (c, chosen) in best.items()
                          if before <= used and used - before - 1 < len(part)) for used in range(distance + 2) if any(b <= used for b in best)}
    return best[distance + 1]


def search_masks(fingerprints: DataFrame, distance: int) -> list[int]:
    """Masks of the bits under which every fingerprint is filed."""
    together, rows = bit_counts(fingerprints), fingerprints.count()
    share = np.diag(together) / max(rows, 1)
    choices = [(*thresholds(parts, share, rows, distance), parts) for n in range(1, distance + 2) for parts in [bit_parts(together, rows, n)]]
    _, chosen, parts = min(choices, key=lambda c: c[0])
    value = lambda bits: sum(1 << b for b in bits)
    return [value(part) & ~value(blank) for part, t in zip(parts, chosen) if t >= 0 for blank in combinations(part, t)]


def near_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of near values connect, at most one for each value."""
    found: list[tuple[int, int]] = []
    if len(values) < 12:
        own = [int(v) for v in values]
        return [(a, b) for a, b in combinations(own, 2) if a != b and (a ^ b).bit_count() <= distance]
    rest = np.unique(values)
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            found += [(int(at), int(x)) for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return found


def links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """``a`` and ``b``: links between distinct fingerprints that differ in ``distance`` bits at most."""
    masks = np.array(search_masks(fingerprints, distance), "u8")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(1, len(masks) + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                own = batch.slice(at, 4096).column(0).to_numpy().view("u8")
                key = ((own[:, None] & masks) ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
                key = (key ^ key >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
                yield pa.RecordBatch.from_arrays([pa.array((key ^ key >> np.uint64(29)).ravel().view("i8")), pa.array(np.repeat(own, len(masks)).view("i8"))], names=["key", "fingerprint"])

    filed = fingerprints.select("fingerprint").mapInArrow(keys, "key long, fingerprint long")
    blocks = filed.groupBy("key").agg(F.count("*").alias("n")).filter(F.col("n") > BLOCK).select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    every = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    # Keys with more rows than a block are few: one in BLOCK rows at most.
    spread = filed.join(stored(blocks, "large-keys"), "key", "left").select(F.explode(F.coalesce(F.when(F.col("blocks").isNotNull(), every), F.array("key"))).alias("key"), "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), "i8")

        def found(rows: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(rows[0])) + 1
            pairs = [p for group in np.split(rows[1].view("u8"), edges) if len(group) > 1 for p in near_links(group, distance)]
            a, b = np.array(pairs, "u8").reshape(-1, 2).T.copy().view("i8")
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            held = np.hstack((held, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
            whole = int(np.searchsorted(held[0], held[0][-1])) if held.shape[1] else 0  # the last key may go on
            if whole:
                yield found(np.ascontiguousarray(held[:, :whole]))
                held = held[:, whole:]
        if held.shape[1]:
            yield found(np.ascontiguousarray(held))

    return spread.repartition("key").sortWithinPartitions("key").mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed integer) and ``component_id`` of every row.

    ``component_id`` is the smallest id that links reach, the document itself
    included.  Null and empty texts have fingerprint 0 and are linked like any
    other.  Repeated ids give a row each; other columns are ignored.  A null id
    counts only if its component has no other.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = components(links(distinct, distance))
    rooted = stored(distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    least = stored(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "component-ids")
    named = stored(rooted.join(least, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
