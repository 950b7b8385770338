"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node that isn't the smallest of its component.

    ``links (a, b)`` holds undirected links between ids; its order, repeats
    and self-links don't matter.  Rounds of star operations attach each node
    to the smallest neighbour until nothing changes, which takes a number of
    rounds logarithmic in the longest path.  Each round is checkpointed in
    the shared checkpoint folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .filter("node != to").distinct().checkpoint())
    before = None
    while (now := _summary(edges)) != before:
        before = now
        edges = _towards_smallest(_around_smallest(edges)).checkpoint()
    return edges.withColumnRenamed("to", "component")


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def _around_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour, or to itself if it is smaller."""
    both = edges.union(edges.select("to", "node"))
    smallest = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(smallest, "node").filter("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = edges.join(smallest, "node").filter("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(smallest).distinct()
