"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.session import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two bigint columns; direction, repeats, self links and nulls
    don't matter.  Returns (node, component), without nodes that have no link.

    Each pass gives the nodes a fresh random order, lets every node step to its
    best neighbour in that order, and keeps the links between the places
    reached.  Links shrink by a constant factor a pass whatever the shape of
    the graph.  All joins start from stored tables, so that Spark can split
    the partition of a node with very many links.
    """
    edges = stored(links.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
                   .where("a < b").distinct(), "links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        def rank(column: str, turn: int = len(steps)):
            return F.xxhash64(F.col(column), F.lit(turn))

        step = stored(
            edges.union(edges.select("b", "a")).groupBy("a")
            .agg(F.min_by("b", rank("b")).alias("best"), F.min(rank("b")).alias("best_rank"))
            .select(F.col("a").alias("node"),
                    F.when(F.col("best_rank") < rank("a"), F.col("best")).otherwise(F.col("a"))
                    .alias("place")), "steps")
        steps.append(step)
        edges = stored(
            edges.join(step.select(F.col("node").alias("a"), F.col("place").alias("to_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("place").alias("to_b")), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a < b").distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps.pop()
    while steps:
        later = labels.select(F.col("node").alias("place"), F.col("place").alias("last"))
        labels = steps.pop().join(later, "place", "left").select(
            "node", F.coalesce("last", "place").alias("place"))
    labels = stored(labels, "labels")
    smallest = stored(labels.groupBy("place").agg(F.min("node").alias("component")), "smallest")
    return labels.join(smallest, "place").select("node", "component")
