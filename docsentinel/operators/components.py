"""Connected groups of linked items."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from docsentinel.session import cut_lineage


def _lowest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """The smallest ``other`` of each node; stored, so that joins to it can split busy nodes."""
    return cut_lineage(edges.groupBy(node).agg(F.min(other).alias("root")))


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``root`` of every item with a link; items share a root if links connect them.

    The root is the smallest id of the group.  Each step points all neighbours of
    an item, first the larger and then the smaller ones, to the smallest of them,
    until every group is a star around its root.  The number of steps grows with
    the logarithm of the longest chain; busy items are never gathered in one
    place.  Links with a null end, and from an item to itself, are ignored.
    """
    edges = cut_lineage(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    state = None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == state:
            break
        state = digest
        both = edges.union(edges.select("low", "high"))
        lowest = _lowest(both, "high", "low").select("high", F.least("high", "root").alias("root"))
        larger = cut_lineage(both.select(F.col("low").alias("node"), "high").join(lowest, "high").where("node > high")
                             .select(F.col("node").alias("high"), F.col("root").alias("low")).distinct())
        smaller = larger.join(_lowest(larger, "high", "low"), "high")
        edges = cut_lineage(smaller.select("high", F.col("root").alias("low"))
                            .union(smaller.where("low != root").select("low", "root")).distinct())
    members = edges.select(F.col("high").alias("id"), F.col("low").alias("root"))
    return members.union(edges.select("low", "low").distinct())
