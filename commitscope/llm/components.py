"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.storage import keep


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``edges(a, b)``: the smallest id it reaches.

    Alternates two steps until the edges stop changing.  The first links every
    larger neighbour of a node to the smallest one, the second links the node and its smaller
    neighbours to the smallest; chains shrink by at least half each time.  Minima are combined
    before the shuffle, and each state is a stored table.
    """
    state = keep(_oriented(edges), "components")
    mark = _fingerprint(state)
    while True:
        both = state.select("a", "b").union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = _oriented(wide)
        low = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", "m"))
        state = keep(_oriented(narrow), "components")
        before, mark = mark, _fingerprint(state)
        if mark == before:
            break
    roots = state.select(F.col("b").alias("node")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges with the larger id first; loops and null ends drop out."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free hash of them."""
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(b, a))")).first()
    return tuple(row)
