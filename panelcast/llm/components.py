"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


def _stars(links: DataFrame) -> DataFrame:
    """Tie each node's neighbours, and then each node, to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    large = large.where("a <> b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").select("a", "b", "least")
    joined = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
    return joined.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (``a``, ``b``), the smallest one it can reach, as ``node`` and ``component``.

    Links of a node to itself or with a null end say nothing. Each round ties
    neighbours closer to their smallest node, until every component is a star;
    the rounds grow with the logarithm of the longest path, not with the rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = cut_lineage(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        links, before = cut_lineage(_stars(links), "links"), state
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))


class Forest:
    """Joins a task's items 0, 1, 2 ... into trees."""

    def __init__(self, size: int) -> None:
        self.above = list(range(size))

    def root(self, item: int) -> int:
        above = self.above
        while above[item] != item:
            above[item] = above[above[item]]
            item = above[item]
        return item

    def join(self, a: int, b: int) -> bool:
        """Join the trees of two items; whether they were apart."""
        a, b = self.root(a), self.root(b)
        self.above[max(a, b)] = min(a, b)
        return a != b
