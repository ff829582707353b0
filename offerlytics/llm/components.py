"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlytics.llm.tables import stored


TURNS = 2  # between two stored tables


def hung(edges: DataFrame) -> DataFrame:
    """One turn of :func:`components`: hangs each node's larger neighbours below its smallest, then the smaller ones too.

    Rows come together by node once for each half, for removing equal rows as well as for the
    smallest neighbour.
    """
    least = F.min("up").over(Window.partitionBy("node"))
    ways = F.explode(F.array(F.struct("node", "up"), F.struct(F.col("up").alias("node"), F.col("node").alias("up"))))
    both = edges.select(ways.alias("way")).select("way.*").repartition("node").distinct()
    large = (both.withColumn("least", F.least("node", least)).where("up > node")
             .select(F.col("up").alias("node"), F.col("least").alias("up"), (F.col("least") != F.col("node")).alias("moved"))
             .repartition("node").groupBy("node", "up").agg(F.max("moved").alias("moved")))
    higher = F.col("up") != F.col("least")
    return large.withColumn("least", least).select(
        F.when(higher, F.col("up")).otherwise(F.col("node")).alias("node"), F.col("least").alias("up"),
        (higher | F.col("moved")).alias("moved"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all nodes with links ``one``, ``other``.

    Turns go on until one has ``moved`` no link and each component is a star around its
    smallest node.  That takes a number of turns in the order of the logarithm of the nodes;
    links stay in Spark, at most one per former link.
    """
    edges = links.where("one != other").select(F.greatest("one", "other").alias("node"), F.least("one", "other").alias("up"))
    moved = True
    while moved:
        for _ in range(TURNS):
            edges = hung(edges)
        edges = stored(edges, "links")
        moved = edges.agg(F.max("moved")).first()[0]
    return (edges.select("node", F.col("up").alias("component"))
            .unionByName(edges.select(F.col("up").alias("node"), F.col("up").alias("component")).distinct()))


def roots(parents: list[int]) -> list[int]:
    """For a forest in one task's memory, the root of every node."""
    for node in range(len(parents)):
        root = node
        while parents[root] != root:
            root = parents[root]
        while parents[node] != root:
            parents[node], node = root, parents[node]
    return parents
