"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts.sources.sinks import materialize


def _towards_least(links: DataFrame, *, itself: bool) -> DataFrame:
    """Each row's ``b`` paired with the least ``b`` around its ``a`` (``a`` too, if ``itself``)."""
    least = F.min("b")
    stars = links.groupBy("a").agg((F.least(least, F.first("a")) if itself else least).alias("m"))
    return links.join(stars, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); the component is its least node.

    Every round points the larger neighbours of each node at its least neighbour, then does the
    same among the smaller ones, until each component is a star around its least node.  That
    takes about log(diameter) rounds.  Rounds are cut with checkpoints.  Links with a NULL end
    and links from a node to itself connect nothing.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = materialize(ordered.distinct())
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_least(both, itself=True).where("b > a")
        large = larger.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _towards_least(large, itself=False)
        inner = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = materialize(inner.unionByName(small.select("a", F.col("m").alias("b"))).distinct())
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("double"))).first()
        if seen == mark:
            break
        mark = seen
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
