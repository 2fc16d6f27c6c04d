"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.storage import store


def _nearest(edges: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest node among itself and its neighbours."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges (a, b) with the smallest node it reaches.

    Returns (node, component). Alternates two star operations until the edges
    no longer change: each node's larger neighbours, then its smaller ones,
    are tied to its smallest neighbour. The number of steps grows with the
    logarithm of the graph; hubs are combined before each shuffle. Nodes
    without an edge are absent; an empty graph gives an empty result.
    """
    edges = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    before, state = None, _state(edges)
    while state != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = store(large, "large-star")
        small = large.join(_nearest(large), "a").select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("e"))
        edges = store(small.select(F.col("e.b").alias("a"), F.col("e.least").alias("b")).where("a <> b").distinct(), "small-star")
        before, state = state, _state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
