"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``(a, b)`` edges.

    Nodes of one component share one ``root``, some node of the component.
    Each round draws a fresh random order, points every node at its first
    neighbour in that order (or itself), and merges nodes with what they point
    at. A constant share of nodes vanishes per round in expectation, so long
    chains take logarithmically many rounds. Only narrow rows are shuffled,
    minima combine before the shuffle, and each round is written out.
    """
    edges = saved(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "edges")
    roots = None
    turn = 0
    while not edges.isEmpty():
        def order(column: str):
            return F.xxhash64(F.lit(turn), F.col(column))

        both = edges.union(edges.select("b", "a"))
        hooks = saved(
            both.groupBy("a").agg(F.min(F.struct(order("b").alias("rank"), "b")).alias("first"))
            .select("a", F.when(F.col("first.rank") < order("a"), F.col("first.b"))
                    .otherwise(F.col("a")).alias("to")), "hooks")
        left = hooks.select("a", F.col("to").alias("left"))
        right = hooks.select(F.col("a").alias("b"), F.col("to").alias("right"))
        edges = saved(
            edges.join(left, "a").join(right, "b").where(F.col("left") != F.col("right"))
            .select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b"))
            .distinct(), "edges")
        if roots is None:
            roots = hooks.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            step = hooks.select(F.col("a").alias("root"), "to")
            roots = saved(roots.join(step, "root", "left")
                          .select("node", F.coalesce("to", "root").alias("root")), "roots")
        turn += 1
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
