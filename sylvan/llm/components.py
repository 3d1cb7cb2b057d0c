"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.llm.common import store


def _nearest(edges: DataFrame) -> DataFrame:
    """Smallest neighbour of every node u, or u itself if that is smaller."""
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low")).select("node", F.least("node", "low").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest one."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        both.join(_nearest(both), F.col("u") == F.col("node")).filter("v > u")
        .select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u <> v").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    hung = down.join(_nearest(down), F.col("u") == F.col("node")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return hung.unionByName(_nearest(down).select(F.col("node").alias("u"), F.col("low").alias("v"))).filter("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node that has an edge, root being the smallest
    node of its component.  ``edges`` has the columns u and v.

    Large-star and small-star steps alternate until nothing changes; each
    leaves no more edges than before and keeps components connected.
    """
    edges = store(edges.select("u", "v").filter("u <> v").distinct(), "edges")
    before = None
    while True:
        edges = store(_small_star(_large_star(edges)), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
