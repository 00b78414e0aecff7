"""Quality rules that compare a document's make-up with that of its language.

Two histograms describe a text: its characters by class, and its words by the
common words of its language, with one bin for all the rest.  Each is compared
with the language's own histogram by the Jensen-Shannon distance, a number from 0
(the same) to 1 (nothing in common).  Short texts have ragged histograms, so each
distance counts only from a least length on.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Character classes by pattern; white space and all other letters are two more.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "symbol": SYMBOLS, "mark": r"[^\p{L}\p{N}\s#*$%&|<>]"}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    #: Largest share of words in three-word runs that occur again.
    max_repeated: float = 0.5
    #: A word is common if it makes up this share of its language: at most 1 / share words are.
    common_share: float = 0.01
    max_class_distance: float = 0.25
    max_word_distance: float = 0.22
    #: Least number of words for the word histogram to count.
    word_guard: int = 100
    #: Least number of documents and of words from which a language's make-up is known.
    reference_docs: int = 10
    reference_words: int = 2000


def measures(text: Column) -> Column:
    """Struct of the words of a text and its counts; a null text has none."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.struct(
        F.array_remove(F.split(text, WHITE), "").alias("words"), F.length(text).alias("chars"),
        F.length(F.regexp_replace(text, WHITE, "")).alias("word_chars"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        *(F.regexp_count(text, F.lit(pattern)).alias(name) for name, pattern in CLASSES.items()))


def _bound(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often ``result`` uses it."""
    return F.transform(F.array(value), result)[0]


def repeated_words(words: Column) -> Column:
    """Number of words in three-word runs that occur twice or more in the text, the first included."""

    def hashes(own: Column) -> Column:
        return F.when(F.size(own) > 3, F.transform(F.sequence(F.lit(0), F.size(own) - 3), lambda i: F.xxhash64(F.get(own, i), F.get(own, i + 1), F.get(own, i + 2))))

    def covered(runs: Column) -> Column:
        """Sorts the runs only if some are equal."""
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _bound(placed, words_in_equal))

    def words_in_equal(ordered: Column) -> Column:
        same = lambda own, i: F.coalesce(F.get(ordered, i)["run"] == own["run"], F.lit(False))
        again = F.filter(ordered, lambda own, i: same(own, i - 1) | same(own, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(again["at"], lambda at: F.array(at, at + 1, at + 2)))))

    return F.coalesce(_bound(_bound(words, hashes), covered), F.lit(0))


def _class_counts(m: Column) -> list[Column]:
    known = [m[name] for name in CLASSES]
    return [*known, m["chars"] - m["word_chars"], F.greatest(m["word_chars"] - sum(known), F.lit(0))]


def distance(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance of an array of counts to an array of shares that add up to 1."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(F.transform(counts, lambda c: c / total), shares, lambda p, q: part(p, q) + part(q, p))
    return F.when(total > 0, F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0))))


def language_references(docs: DataFrame, rules: QualityRules, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, the shares of its character classes, its common words and their shares.

    One row for each language with enough documents and words; in fewer, a
    document would be compared mostly with itself.  All of its documents count.
    """
    docs = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).filter("lang is not null")
    counted = docs.select("lang", measures(F.col("text")).alias("m")).select("lang", F.size("m.words").alias("words"), *(c.alias(f"c{i}") for i, c in enumerate(_class_counts(F.col("m")))))
    classes = [f"c{i}" for i in range(len(CLASSES) + 2)]
    own = counted.groupBy("lang").agg(*(F.sum(c).cast("double").alias(c) for c in ["words", *classes]), F.count_if(F.col("words") > 0).alias("docs")).collect()
    own = [r for r in own if r.docs >= rules.reference_docs and r.words >= rules.reference_words]
    words = docs.select("lang", F.explode(F.split(F.coalesce("text", F.lit("")), WHITE)).alias("word")).filter("word <> ''")
    # A sketch of fixed size finds every word that makes up such a share, its count off by a hundredth at most.
    most = math.ceil(1 / rules.common_share)
    counted_words = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {most}, {1 << math.ceil(math.log2(140 * most))})").alias("top")).collect()
    tops = {r.lang: r.top for r in counted_words}
    rows = []
    for r in own:
        common = sorted(((t["count"], t.item) for t in tops.get(r.lang, []) if t["count"] >= rules.common_share * r.words), key=lambda c: (-c[0], c[1]))
        chars, total = [r[c] for c in classes], max(r.words, 1.0)
        rows.append((r.lang, [c / max(sum(chars), 1.0) for c in chars], [w for _, w in common], [*(n / total for n, _ in common), 1 - sum(n for n, _ in common) / total]))
    return docs.sparkSession.createDataFrame(rows, "lang string, class_shares array<double>, common_words array<string>, word_shares array<double>")


def judge(docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``quality``, which replaces a column of that name.

    It has ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short or too repetitive),
    ``class_distance``, ``word_distance`` and ``kept``.  Null and empty texts have
    no words and fail.  A document without a language, or with one that too few
    have, is compared with every language that has a reference and has the
    distances to the nearest; if none has, the other rules decide.
    """
    references = language_references(docs, rules, text_col, lang_col)
    # At most 1 / common_share words for each language.
    one = F.struct(F.col("class_shares").alias("classes"), F.col("common_words").alias("common"), F.col("word_shares").alias("shares"))
    known = references.select(F.col("lang").alias("_lang"), F.array(one).alias("_references")).unionByName(
        references.agg(F.collect_list(one).alias("_references")).select(F.lit(None).cast("string").alias("_lang"), "_references"))
    found_references = references.select("lang", "common_words").collect()
    languages, any_common = [r.lang for r in found_references], sorted({w for r in found_references for w in r.common_words})
    own = docs[lang_col].cast("string")
    measured = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), measures(docs[text_col]).alias("_m"), F.when(own.isin(languages), own).alias("_own"))
    joined = measured.join(F.broadcast(known), F.col("_own").eqNullSafe(F.col("_lang")), "left")
    m, words, common = F.col("_m"), F.col("_m.words"), F.col("_common")
    joined = joined.withColumn("_common", F.filter(words, lambda w: w.isin(any_common)))

    def distances(reference: Column) -> Column:
        hits = F.transform(reference["common"], lambda c: F.size(common) - F.size(F.array_remove(common, c)))
        counts = _bound(hits, lambda own: F.concat(own, F.array(F.size(words) - F.aggregate(own, F.lit(0), lambda a, n: a + n))))
        return F.struct(distance(counts, reference["shares"]).alias("word"), distance(F.array(*_class_counts(m)), reference["classes"]).alias("class"))

    found = joined.withColumn("_nearest", F.array_min(F.transform("_references", distances))).withColumn("_q", F.struct(
        F.size(words).cast("long").alias("n_words"), m["word_chars"].cast("long").alias("word_chars"), m["symbol"].cast("long").alias("n_symbols"),
        (F.size(m["lines"]) - F.size(F.array_distinct(m["lines"]))).cast("long").alias("n_dup_lines"), repeated_words(words).cast("long").alias("n_repeat_words"),
        F.col("_nearest.class").alias("class_distance"), F.col("_nearest.word").alias("word_distance")))
    q = F.col("_q")
    base = (q["n_words"] < rules.min_words) | (q["n_repeat_words"] > rules.max_repeated * q["n_words"])
    unlike = (q["class_distance"] > rules.max_class_distance) | ((q["n_words"] >= rules.word_guard) & (q["word_distance"] > rules.max_word_distance))
    verdict = q.withField("base_failed", base).withField("kept", ~base & ~F.coalesce(unlike, F.lit(False)))
    return found.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c != "quality"), verdict.alias("quality"))
