"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every node of ``pairs`` (a, b); component is its smallest node.

    Alternates large-star and small-star steps until the edges are stars. Each step
    aggregates before it shuffles, never gathers a neighbourhood, and is stored, so
    the number of steps grows with the logarithm of the graph only. Self-loops and
    null ends are ignored; an empty table gives an empty result.
    """
    edges = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges = stored(edges, "components")
    before = _summary(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "components")
        after = _summary(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
