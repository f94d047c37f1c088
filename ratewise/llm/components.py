"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that is not the smallest of its component.

    Alternates two steps until nothing changes: every node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones.
    The number of steps grows with the logarithm of the longest path.  Each
    step is a written table, and no node's neighbours are gathered in a row.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    mark = fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        outward = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(inward.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
        before, mark = mark, fingerprint(links)
        if mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
