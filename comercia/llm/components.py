"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comercia.llm.common import staged


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node around it: the larger ones, or the others and itself."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    tied = near.join(least, "a").where("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        tied = tied.union(least.select("a", F.col("least").alias("b")))
    return tied.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b): the smallest node it reaches.

    Both kinds of star keep components whole and shorten their paths, so the links become
    stars around the smallest nodes after a logarithmic number of rounds. Each round is
    written to the shared folder. Links of a node with itself are ignored.
    """
    summary = (F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := tuple(links.agg(*summary).first())) != before:
        before = now
        links = staged(_star(_star(links, larger=True), larger=False), "links")
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
