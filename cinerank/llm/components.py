"""Connected components of links between rows, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself."""
    return links.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))


def _state(links: DataFrame) -> tuple:
    return links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of ``links`` (columns ``node`` and ``other``, never null).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each step
    aggregates before it joins, so a node with very many links is split over
    tasks. The number of rounds grows with the logarithm of the longest chain.
    Returns ``node`` and ``root``; a node that is its own root is included.
    """
    links = materialize(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        up = both.join(_nearest(both), "node").where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        up = up.distinct()
        low = _nearest(up)
        down = up.join(low, "node").where("other != root").select(F.col("other").alias("node"), F.col("root").alias("other"))
        links = materialize(down.unionByName(low.select("node", F.col("root").alias("other"))).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("other").alias("root")).unionByName(links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct())
