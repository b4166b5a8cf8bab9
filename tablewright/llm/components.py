"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import materialise


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all linked nodes.

    ``links`` has columns ``a`` and ``b``.  Two steps take turns until nothing changes:
    each node links its larger neighbours to its smallest one, then each node links its
    smaller neighbours to the smallest.  Both keep the components; the number of turns
    grows with the logarithm of the longest chain.  Every turn is kept in the shared
    checkpoint folder, so a lost executor repeats one turn at most.
    """
    links = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b")).distinct()
        before = state
        around = _both_ways(links)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.filter("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = materialise(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(small.select("a", "low")).filter("a > b").distinct())
