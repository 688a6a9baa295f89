"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def components(edges: DataFrame, one: str = "a", other: str = "b") -> DataFrame:
    """`id` and `component` (smallest id reached) of every id that has an edge to another.

    Each round ties the larger neighbours of a node, then all smaller ones, to
    its smallest neighbour, until every edge ends at the component's smallest id.
    The number of rounds grows with the logarithm of the longest path.
    """
    low, high = F.least(one, other), F.greatest(one, other)
    edges = materialize(edges.select(high.alias("a"), low.alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        edges = materialize(small.where("a != b").distinct())
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
