"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.tables import stored


def _towards_lowest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the lowest node among them. With
    ``larger`` only neighbours above the node move, else only those below it."""
    ways = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = ways.join(lowest, "a")
    if larger:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, lead) for every node of ``links`` (a long, b long): ``lead`` is
    the lowest node that it is linked to over any number of steps.

    Needs about log2(longest path) rounds; a star is done after one. Each
    round groups and joins per node, so a node with very many links is an
    ordinary skewed join that Spark splits.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = lambda df: tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
    before, now = None, state(links)
    while now != before and now[0]:
        links = stored(_towards_lowest(_towards_lowest(links, larger=True), larger=False), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("lead")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("lead")).distinct())
