"""Phrases of two to four words that stand together more often than their parts suggest.

Texts are first written as word numbers, in chunks with a dictionary of their own.
The chunks' dictionaries are joined with the table of frequent words, so no task
needs all words.  Each chunk counts its phrases in a quotient filter; the filters
are merged bucket by bucket across chunks.  A phrase can only be frequent if its
words are, so rare words end a phrase from the start.

A cut splits a phrase into two parts; its score compares the phrase's count with
those of the parts, and the weakest cut counts.  A phrase that nearly always
stands inside a longer one is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import quotient_filter as qf
from riskloom.llm.storage import stored

MAX_WORDS = 4
#: Words after which a chunk is closed, and counters that meet in one task.
CHUNK_WORDS = 1 << 21
BUCKET_KEYS = 1 << 20
#: A filter is cut into 2 ** STEP_BITS buckets at once; more buckets take more steps.
STEP_BITS = 8

_BREAK = b"\xff"  # in no UTF-8 text
_SAME = bytes(10 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in range(256))


class _Numbers(dict):
    """Numbers words as they come; 0 ends a piece."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _chunks(chunk_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over (lang, text): chunks of each language as word numbers."""

    def close(held: dict[str, tuple[_Numbers, list[np.ndarray]]]) -> pa.RecordBatch:
        langs, words, counts, codes = [], [], [], []
        for lang, (numbers, parts) in held.items():
            own = np.concatenate(parts)
            langs.append(lang)
            words.append(pa.array([*numbers][1:], pa.binary()).cast(pa.string()))
            counts.append(np.bincount(own, minlength=len(numbers))[1:])
            codes.append(own.astype("<u4").tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array([w.to_pylist() for w in words], pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int64())), pa.array(codes, pa.binary())],
            names=["lang", "words", "counts", "codes"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = {}, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some: dict[str, list[bytes]] = {}
                for lang, text in zip(batch.column(0).slice(at, 200).to_pylist(), batch.column(1).slice(at, 200).to_pylist()):
                    some.setdefault(lang, []).append(text)
                for lang, texts in some.items():
                    numbers, parts = held.setdefault(lang, (_Numbers(), []))
                    tokens = b"\n".join([*texts, b""]).lower().translate(_SAME).replace(b"\n", b" \xff ").split()
                    parts.append(np.fromiter(map(numbers.__getitem__, tokens), "u4", len(tokens)))
                    n += len(tokens)
                if n >= chunk_words:
                    yield close(held)
                    held, n = {}, 0
        if held:
            yield close(held)

    return code


def phrase_filter(words: np.ndarray, bits: int) -> qf.Counts:
    """Counts all phrases in a sequence of word ids (under ``2 ** bits``; 0 ends a phrase)."""
    words = np.concatenate((words, np.zeros(3, "u8")))
    two = (words[:-1] > 0) & (words[1:] > 0)
    three = two[:-1] & two[1:]
    four = three[:-1] & two[2:]
    at = np.flatnonzero(two)
    pairs, rank, n_two = np.unique(words[at] << np.uint64(bits) | words[at + 1], return_inverse=True, return_counts=True)
    place = np.zeros(len(words), "u8")
    place[at] = rank
    at = np.flatnonzero(three)
    triples, n_three = np.unique(place[at] << np.uint64(32) | words[at + 2], return_counts=True)
    at = np.flatnonzero(four)
    fours, n_four = np.unique(place[at] << np.uint64(32) | place[at + 2], return_counts=True)
    first, last = np.uint64(32), np.uint64(0xFFFFFFFF)
    high = np.concatenate((pairs, pairs[triples >> first], pairs[fours >> first]))
    low = np.concatenate((np.zeros(len(pairs), "u8"), (triples & last) << np.uint64(bits), pairs[fours & last]))
    high, low = qf.permute(high, low, 2 * bits)
    order = np.lexsort((low, high))
    return qf.Counts(high[order], low[order], np.concatenate((n_two, n_three, n_four)).astype("u8")[order])


def _filters(found: list[tuple[int, bytes]], part: int) -> pa.Table:
    return pa.table({"bucket": pa.array([b for b, _ in found], pa.int64()), "part": pa.array([part] * len(found), pa.int64()),
                     "filter": pa.array([f for _, f in found], pa.binary())})


def _phrase_counts(chunks: DataFrame, ids: DataFrame, id_bits: int, occurrences: int, min_count: int, bucket_keys: int, step_bits: int) -> DataFrame:
    """``ids`` (of the words) and ``n`` of every phrase with ``min_count`` occurrences, over all chunks."""
    width = 2 * id_bits
    bits = min((2 * occurrences // bucket_keys).bit_length(), width)
    step, schema = min(step_bits, bits), "bucket long, part long, filter binary"

    def count(chunk: pa.Table, own: pa.Table) -> pa.Table:
        found = []
        for codes in chunk.column("codes").to_pylist():
            codes = np.frombuffer(codes, "<u4")
            known = np.zeros(int(codes.max(initial=0)) + 1, "u8")
            known[own.column("pos").to_numpy() + 1] = own.column("id").to_numpy()
            found += qf.buckets(phrase_filter(known[codes], id_bits), width, 0, step)
        return _filters(found, chunk.column("chunk")[0].as_py() if len(chunk) else 0)

    def whole(group: pa.Table, known: int) -> qf.Counts:
        return qf.merged([qf.unpack(f, width, b, known) for b, f in zip(group.column("bucket").to_pylist(), group.column("filter").to_pylist())])

    def cut(known: int, step: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: _filters(qf.buckets(whole(group, known), width, known, step), group.column("part")[0].as_py())

    filters = chunks.select("chunk", "codes").groupBy("chunk").cogroup(ids.groupBy("of_chunk")).applyInArrow(count, schema)
    known = step
    while known < bits:
        # Buckets that are still too large are merged in parts, and each part is cut further.
        step, parts = min(step_bits, bits - known), 1 + (2 * occurrences // bucket_keys >> known)
        filters = filters.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(parts))).groupBy("bucket", "part").applyInArrow(cut(known, step), schema)
        known += step

    def frequent(group: pa.Table) -> pa.Table:
        counts = whole(group, bits)
        often = counts.n >= min_count
        high, low = qf.restore(counts.high[often], counts.low[often], width)
        last = np.uint64((1 << id_bits) - 1)
        words = (high >> np.uint64(id_bits), high & last, low >> np.uint64(id_bits), low & last)
        return pa.table({**{f"w{i}": w.astype("i8") for i, w in enumerate(words)}, "n": counts.n[often].astype("i8")})

    counted = filters.select("bucket", "filter").groupBy("bucket").applyInArrow(frequent, "w0 long, w1 long, w2 long, w3 long, n long")
    return counted.select(F.array_remove(F.array("w0", "w1", "w2", "w3"), 0).alias("ids"), "n")


def _parts(ids: Column, least: int) -> Column:
    """All shorter phrases inside a phrase, of ``least`` words or more."""
    return F.flatten(F.transform(F.sequence(F.lit(least), F.size(ids) - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.size(ids) - k + 1), lambda i: F.slice(ids, i, k))))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 30, top: int = 2000, inside: int = 80,
                 chunk_words: int = CHUNK_WORDS, bucket_keys: int = BUCKET_KEYS, step_bits: int = STEP_BITS) -> DataFrame:
    """The ``top`` phrases of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a``, ``l`` and ``r`` count the phrase and its two parts at the cut with the
    lowest ``score``, ``floor(2000000 a / (l + r))``; ``n`` counts all words of the
    language.  A phrase goes if a longer one holds it in ``inside`` per cent of its
    places or more.  Letters A to Z are lower case; phrases end at ``.,;:!?`` and
    line ends.  A null language is ``und``; null and empty texts have no words;
    repeated rows count each time; other columns are ignored.
    """
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    coded = source.mapInArrow(_chunks(chunk_words), "lang string, words array<string>, counts array<long>, codes binary")
    chunks = stored(coded.withColumn("chunk", F.monotonically_increasing_id()), "word-chunks")

    words = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("pos", "w")).select(
        "chunk", "lang", "pos", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    often = words.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    placed = stored(often.withColumn("place", F.monotonically_increasing_id()), "frequent-words")
    # A place is the partition, then the row in it; ids take both in turn and stay small.
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    parts = (placed.agg(F.max(part)).first()[0] or 0) + 1
    vocabulary = placed.select("lang", "word", "n", (1 + row * parts + part).alias("id"))
    largest, occurrences = vocabulary.agg(F.coalesce(F.max("id"), F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    own_ids = words.join(vocabulary.select("lang", "word", "id"), ["lang", "word"]).select(F.col("chunk").alias("of_chunk"), "pos", "id")

    phrases = stored(_phrase_counts(chunks, own_ids, largest.bit_length(), occurrences, min_count, bucket_keys, step_bits), "frequent-phrases")
    counts = phrases.unionByName(vocabulary.select(F.array("id").alias("ids"), "n"))
    cuts = phrases.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")).select(
        "ids", "a", "k", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, F.size("ids")).alias("right"))
    cuts = cuts.join(counts.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left").join(counts.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.filter(F.size("ids") > 2).select("n", F.explode(_parts(F.col("ids"), 2)).alias("ids")).groupBy("ids").agg(F.max("n").alias("longer"))
    enough = F.col("longer").cast("decimal(19, 0)") * 100 >= F.col("a").cast("decimal(19, 0)") * inside
    kept = scored.join(longer, "ids", "left").filter(~F.coalesce(enough, F.lit(False))).select("ids", "a", "cut.score", "cut.l", "cut.r")

    spelled = kept.select("*", F.posexplode("ids").alias("pos", "id")).join(vocabulary.select("id", "lang", "word"), "id").groupBy("ids", "a", "score", "l", "r", "lang").agg(
        F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda w: w["word"])).alias("phrase"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # A language may hold most phrases, so each of many parts of it names its best before they meet.
    some = F.pmod(F.xxhash64("phrase"), F.lit(1 + phrases.count() // (10 * top)))
    first = spelled.withColumn("part", some).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= top)
    totals = chunks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
