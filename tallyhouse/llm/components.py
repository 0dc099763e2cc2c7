"""Connected components of a graph given as links, on any number of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, as (node, component), from links (a, b).

    Links are replaced by links to the smallest node around, first from the far
    and then from the near side, until each component is a star.  No node's links
    are ever gathered in one place, and the number of rounds grows with the
    logarithm of the longest path.  Links that are stars already, each to its smallest
    node, take one round.  Nodes without a link to another have no row.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        far = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        far = far.where("a != b").distinct()
        down = far.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        near = down.join(least, "a")
        links = (near.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .unionByName(near.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = _state(links)
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now


def _state(links: DataFrame) -> Row:
    """The number of links and the sum of their hashes, which tell whether a round changed any."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
