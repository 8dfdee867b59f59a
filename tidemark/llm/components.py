"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b) but the smallest of its component.

    ``component`` is the smallest node that can be reached.  Alternates two steps until
    nothing changes: every node hands its larger neighbours, then its smaller ones, to the
    smallest neighbour it knows.  All links of a component then point to its smallest
    node, after a number of rounds that grows with the logarithm of its size.
    """
    current = staged(_downward(links.select(F.col("a").alias("node"), F.col("b").alias("component"))), "links")
    while not _settled(current):
        both = current.unionByName(current.select(
            F.col("component").alias("node"), F.col("node").alias("component")))
        current = _to_smallest(both, larger=True)
        current = staged(_to_smallest(current, larger=False), "links")
    return current


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.where(F.col("node") != F.col("component")).select(
        F.greatest("node", "component").alias("node"), F.least("node", "component").alias("component")).distinct()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("component").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    moved = links.join(smallest, "node")
    if larger:
        moved = moved.where(F.col("component") > F.col("node")).select(
            F.col("component").alias("node"), F.col("low").alias("component"))
    else:
        moved = moved.select(F.explode(F.array("node", "component")).alias("node"), F.col("low").alias("component"))
    return _downward(moved)


def _settled(links: DataFrame) -> bool:
    """Whether every node has a single link, to one that has none itself."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("component").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not nodes.agg(F.max((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1)))).first()[0]
