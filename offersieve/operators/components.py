"""Connected components of a graph held as an edge table.

Each round contracts the graph by two star operations. The *large star* links
every neighbour above a node to the smallest node of its neighbourhood, the
*small star* does so for the neighbours below it. Long chains halve each round,
so the rounds grow with the logarithm of the longest chain, not with its length.
Every neighbourhood is reduced to its minimum before it is joined back; no group
is gathered in one task, and a hub is an ordinary skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def _to_minimum(links: DataFrame) -> DataFrame:
    """Per node ``u``, the smallest of ``u`` and its neighbours ``v``."""
    return links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def _star_round(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        both.where(F.col("v") > F.col("u"))
        .join(_to_minimum(both), "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )
    lowest = _to_minimum(large)
    small = (
        large.join(lowest, "u")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .union(lowest.select("u", F.col("m").alias("v")))
    )
    return small.distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    Edges have no direction, may repeat, and self-loops and nulls are ignored.
    Nodes without an edge are not returned. An empty edge table gives an empty result.
    """
    current = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct(),
        "components",
    )
    digest = F.struct(F.count("*"), F.bit_xor(F.xxhash64("u", "v")))
    before = current.select(digest).first()[0]
    while before[0]:
        current = stored(_star_round(current), "components")
        after = current.select(digest).first()[0]
        if after == before:
            break
        before = after
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(current.select("v", "v").distinct())
