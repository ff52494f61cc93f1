"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readflow.session import materialize


def _point_to_least(edges: DataFrame) -> DataFrame:
    """(a, b, least): every edge with the least of ``a`` and all its neighbours ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every greater neighbour of a node on the least node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _point_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its lesser neighbours on the least of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    linked = _point_to_least(down)
    return (linked.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(linked.select("a", F.col("least").alias("b"))))


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), where root is the least node it is connected to.

    Roots themselves have no row. Work per round grows with the edges, and no
    node's neighbours are gathered in one place, so very large components are
    fine. The number of rounds grows with the logarithm of the longest path.
    """
    clean = lambda e: e.where("a <> b").distinct()
    current = materialize(clean(edges))
    state = None
    for _ in range(max_rounds):
        current = materialize(clean(_small_star(clean(_large_star(current)))))
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
