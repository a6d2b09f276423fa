"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b): nodes have equal labels exactly when a path joins them.

    Each pass moves every node to its smallest neighbour or itself and keeps the edges between the nodes moved
    to, so the graph shrinks by a constant factor and large stars vanish in one pass. Each pass is stored, which
    keeps plans short and lets a lost executor reread files. Nodes are never gathered in one task: the smallest
    neighbour is an aggregate that is formed before the shuffle.
    """
    moves: list[DataFrame] = []
    left = materialize(edges.where("a <> b").select("a", "b").distinct())
    while left.take(1):
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves.append(materialize(both.groupBy(F.col("a").alias("node"))
                                 .agg(F.least(F.first("a"), F.min("b")).alias("label"))))
        ends = [moves[-1].select(F.col("node").alias(c), F.col("label").alias(f"to_{c}")) for c in ("a", "b")]
        left = materialize(left.join(ends[0], "a").join(ends[1], "b").where("to_a <> to_b")
                           .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("label"))

    def follow(labels: DataFrame, move: DataFrame) -> DataFrame:
        then = move.select(F.col("node").alias("label"), F.col("label").alias("then"))
        return labels.join(then, "label", "left").select("node", F.coalesce("then", "label").alias("label"))

    return reduce(follow, moves)
