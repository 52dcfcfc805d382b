"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): for every node of (a, b) edges, the smallest node it is connected with.

    Each round lets every node point to its smallest neighbour (or itself) and
    goes on with the nodes pointed to, joined where their followers were. The
    largest node of a component drops out in every round, long paths shrink by
    half or more, and the smallest node stays to the end. Neighbours are only
    ever reduced to a minimum, never gathered.
    """
    edges = edges.where("a <> b").select("a", "b")
    links = cut_lineage(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = None
    while True:
        smallest = cut_lineage(links.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to")), "components")
        if labels is None:
            labels = smallest.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            moved = labels.join(smallest.withColumnRenamed("a", "component"), "component", "left")
            labels = cut_lineage(moved.select("node", F.coalesce("to", "component").alias("component")), "components")
        from_, to = smallest.select("a", F.col("to").alias("x")), smallest.select(F.col("a").alias("b"), F.col("to").alias("y"))
        links = links.join(from_, "a").join(to, "b").where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b"))
        links = cut_lineage(links.distinct(), "edges")
        if links.isEmpty():
            return labels
