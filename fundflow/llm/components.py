"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.session import stored


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that is not the smallest of its component.

    ``links`` has columns ``a`` and ``b``.  In each round every node points its
    greater neighbours, then its smaller ones, to the smallest node it knows,
    so all nodes of a component come to point to its smallest node in a number
    of rounds that grows with the logarithm of its size.  Every round is
    stored, which lets Spark split the links of a node with very many.
    """
    edges = stored(_pointing_down(links), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = stored(_pointing_down(_to_smallest(both, both.where("b > a"))), "links")
        edges = stored(_pointing_down(_to_smallest(edges, edges)), "links")


def _to_smallest(seen: DataFrame, moved: DataFrame) -> DataFrame:
    """Each ``moved`` link's far end, linked to the smallest node that its near end has ``seen``, itself included."""
    smallest = stored(seen.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest")
    far = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return far.union(smallest.select("a", F.col("low").alias("b")))


def _pointing_down(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
