"""Connected components of a graph that is given as a table of links.

Every round points each node's larger neighbours at the smallest node around it,
then does the same with the smaller neighbours.  Trees flatten quickly, and the
table never holds more links than at the start.  Minima are aggregated before the
shuffle and stored before they are joined, so that adaptive execution can split
the links of a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for all but the roots.

    ``links`` has the columns ``a`` and ``b``.  Direction, repeated links and
    links of a node to itself make no difference.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while state != (state := _state(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
        links = stored(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "least")
        lower = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(lower.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
