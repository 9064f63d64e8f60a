"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from povista.llm.tables import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node named by ``links``; a component is its smallest node.

    Every round ties each node's larger neighbours to its smallest one, then
    its smaller ones (the alternating large-star and small-star steps), which
    halves paths; a node with very many links is only ever aggregated, never
    gathered. Rounds end once every component is a star around its smallest
    node. Links from a node to itself, and links with a null end, are ignored.
    """
    edges = written(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = written(large.where("a <> b").distinct(), "large-star")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = down.join(down.groupBy("a").agg(F.min("b").alias("least")), "a")
        edges = small.select("a", F.col("least").alias("b")).union(small.select("b", "least"))
        edges = written(edges.where("a <> b").distinct(), "small-star")
        nodes = edges.select("a").union(edges.select("b").distinct())
        if nodes.groupBy("a").count().where("count > 1").isEmpty():
            return edges.toDF("node", "component").union(edges.select("b", "b").distinct())
