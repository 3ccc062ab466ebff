"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link; ``links`` has bigint columns a and b.

    Returns one row (node, component) per node, where component is the smallest
    node of the component. Each pass points every node at the neighbour with the
    smallest hash and lets that neighbour take over its links; hashes put the nodes
    in random order, so a long chain shrinks by a constant factor per pass too.
    Nodes are hashed one to one (XXH64 of a bigint), so none can collide.
    """
    edges = written(
        links.where("a <> b").select(F.xxhash64("a").alias("u"), F.xxhash64("b").alias("v"), "a", "b")
    )
    nodes = edges.select(F.col("u").alias("root"), F.col("a").alias("node")).union(edges.select("v", "b")).distinct()
    edges = edges.select("u", "v")
    while not edges.isEmpty():
        both = edges.union(edges.select("v", "u"))
        parents = written(both.groupBy("u").agg(F.least("u", F.min("v")).alias("parent")))
        to = lambda name: parents.select(F.col("u").alias(name), F.col("parent").alias(f"{name}_parent"))
        nodes = written(
            nodes.join(to("root"), "root", "left").select(F.coalesce("root_parent", "root").alias("root"), "node")
        )
        edges = written(
            edges.join(to("u"), "u").join(to("v"), "v")
            .where("u_parent <> v_parent")
            .select(F.least("u_parent", "v_parent").alias("u"), F.greatest("u_parent", "v_parent").alias("v"))
            .distinct()
        )
    smallest = written(nodes.groupBy("root").agg(F.min("node").alias("component")))
    return nodes.join(smallest, "root").select("node", "component")
