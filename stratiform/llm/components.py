"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.session import write_and_read


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node to its smallest neighbour."""
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    back = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    around = ends.unionByName(back) if larger else back
    least = write_and_read(around.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least")
    moved = around.join(least, "node")
    new = moved.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b")) if larger else \
        moved.select(F.col("least").alias("a"), F.explode(F.array("node", "other")).alias("b"))
    return write_and_read(new.where("a < b").distinct(), "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b): root is the smallest node of its component.

    All tasks alternately link larger and smaller neighbours to the smallest one until nothing
    changes; the number of rounds grows with the logarithm of the longest path. A node may have any
    number of edges: each step joins one row a node with them. Nulls are no nodes.
    """
    edges = write_and_read(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                           .where("a < b").distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
                edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
        state = now
        edges = _star(_star(edges, larger=True), larger=False)
