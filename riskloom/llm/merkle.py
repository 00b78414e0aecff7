"""Document fingerprints as Merkle trees over sections, paragraphs and phrases.

Blank lines separate sections and line ends separate paragraphs.  A phrase has up
to three words and ends with its sentence, so that phrases line up again soon
after an edit.  Every node is the hash of its children, and the root is the
fingerprint: equal roots mean equal texts.  Where roots differ, the nodes that
have no equal in the other tree are the edited places, and the share of equal
phrases says how much of the text is still the same.
"""

from __future__ import annotations

import os

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

PHRASE = r"(?:\S*[^\s.!?]\s+){0,2}\S+\s*|\s+"


def tree(text: Column) -> Column:
    """The sections of a text: each has its ``hash`` and its ``paragraphs``, and each
    of these its ``hash`` and the hashes of its ``phrases``.  Null counts as empty."""

    def paragraph(line: Column) -> Column:
        return F.transform(F.regexp_extract_all(line, F.lit(PHRASE), F.lit(0)), lambda phrase: F.xxhash64(phrase))

    def with_hash(phrases: Column) -> Column:
        return F.struct(_node(phrases.cast("array<string>")).alias("hash"), phrases.alias("phrases"))

    def section(part: Column) -> Column:
        return F.transform(F.transform(F.split(part, "\n"), paragraph), with_hash)

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), section)
    return F.transform(sections, lambda own: F.struct(_node(own["hash"]).alias("hash"), own.alias("paragraphs")))


def _node(children: Column) -> Column:
    return F.sha2(F.concat_ws(",", children), 256)


def root(sections: Column) -> Column:
    """The fingerprint: 64 hexadecimal digits."""
    return _node(sections["hash"])


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct phrases that two trees have in common, 0 to 1; 1 if their roots are equal."""
    own, other = (F.array_distinct(F.flatten(F.transform(t, lambda s: F.flatten(s["paragraphs"]["phrases"])))) for t in (a, b))
    common = F.size(F.array_intersect(own, other))
    return F.when(root(a) == root(b), F.lit(1.0)).otherwise(2.0 * common / (F.size(own) + F.size(other)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Section and paragraph numbers (from 0) in ``a`` of the paragraphs that ``b`` lacks.

    Sections that both trees have are skipped without a look at their paragraphs.
    """
    theirs = F.flatten(F.transform(b, lambda s: s["paragraphs"]["hash"]))

    def edited(section: Column, i: Column) -> Column:
        places = F.transform(section["paragraphs"], lambda p, j: F.when(~F.array_contains(theirs, p["hash"]), F.struct(i.alias("section"), j.alias("paragraph"))))
        return F.when(F.array_contains(b["hash"], section["hash"]), F.filter(places, lambda p: F.lit(False))).otherwise(F.filter(places, lambda p: p.isNotNull()))

    return F.flatten(F.transform(a, edited))


def _place(docs: DataFrame) -> Column:
    """A number that never falls from one ``doc_id`` to the next; close ids can share one."""
    number = F.col("doc_id")
    if isinstance(docs.schema["doc_id"].dataType, StringType):
        # The six bytes after those that all ids begin with.
        ends = docs.select(F.min("doc_id"), F.max("doc_id")).first()
        shared = len(os.path.commonprefix([(end or "").encode() for end in ends]))
        number = F.conv(F.rpad(F.hex(F.substring(F.encode("doc_id", "utf-8"), shared + 1, 6)), 12, "0"), 16, 10)
    return F.coalesce(number.cast("double"), F.lit(float("-inf")))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: that of the next document by id; after the last comes the first.

    Numeric or text ids are cut into ranges of like size, so that each range is sorted
    on its own, and the first document of the next range is sent along with each.
    Null ids come first, equal ids are ordered by text, and a single document
    follows itself.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    at = _place(rows)
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # As many numbers as a sort by range keeps on the driver.
    cuts = rows.select(F.percentile_approx(at, [i / ranges for i in range(1, ranges)]).alias("cuts")).first().cuts or []
    splits = [float("-inf"), *sorted({c for c in cuts if c > float("-inf")}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(rows.withColumn("at", at)) if len(splits) > 2 else rows.withColumn("at", at).withColumn("range", F.lit(0.0))
    firsts = ranged.groupBy("range").agg(F.min("at").alias("at")).orderBy("range").collect()
    before = {own.at: firsts[i - 1].range for i, own in enumerate(firsts)}  # the first of a range goes to the range before
    if not before:
        return rows.select("doc_id", "text", F.col("text").alias("next_text"))
    sent_to = spark.createDataFrame(list(before.items()), "at double, to double")
    guests = ranged.join(F.broadcast(sent_to), "at").groupBy("to").agg(F.min(F.struct("doc_id", "text"))["text"].alias("text"))
    both = ranged.select("range", F.lit(0).alias("guest"), "doc_id", "text").unionByName(
        guests.select(F.col("to").alias("range"), F.lit(1).alias("guest"), F.lit(None).cast(rows.schema["doc_id"].dataType).alias("doc_id"), "text"))
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    return both.withColumn("next_text", F.lead("text").over(order)).filter("guest = 0").select("doc_id", "text", "next_text")
