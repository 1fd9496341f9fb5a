"""Connected components of a link table, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` ``(a, b)``, ``root`` being the smallest node it reaches.

    Every node hangs its larger neighbours, then itself and its smaller ones, on the smallest node it knows. This
    repeats until nothing changes: each component is then a star around its smallest node. The number of links
    never grows, and rounds grow with the logarithm of a component's size. An empty table has no components.
    """
    def mark(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    links = kept(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    before = mark(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        outer = both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").distinct()
        low = outer.groupBy("b").agg(F.min("a").alias("low"))
        inner = outer.join(low, "b").select(
            F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a <> b").distinct()
        links = kept(inner)
        after = mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
