"""Connected components of a table of links, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import saved


def _to_least(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours, or with smaller ones only the node itself, to its least neighbour."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return links.join(least, links["a"] == least["node"]).select("a", "b", "least")


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of `links` (a, b).

    Each round ties nodes closer to the smallest node they can reach, first their larger neighbours,
    then their smaller ones, until every component is a star. The rounds grow with the logarithm of a
    component's size. An empty table of links gives an empty result.
    """
    now, before = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
        large = large.where("a != b").distinct()
        small = _to_least(large).select("a", "b", "least")
        small = small.select("a", F.col("least").alias("b")).unionAll(small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        now = saved(small.distinct(), "component-links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = now.select(F.col("b").alias("node")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.select("node", F.col("node").alias("component")))
        before = state
