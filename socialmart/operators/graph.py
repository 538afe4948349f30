"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmart.session import written


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them (and the node itself).

    ``larger`` moves only neighbours above the node, else only those below it and the node.
    Either keeps what is connected connected.
    """
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next"))
    around = down.unionByName(down.select(F.col("next").alias("node"), F.col("node").alias("next"))) if larger else down
    least = around.groupBy("node").agg(F.least(F.min("next"), F.first("node")).alias("least"))
    moved = around.join(least, "node")
    if larger:
        out = moved.where("next > node").select(F.col("next").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("next").alias("a"), F.col("least").alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node: ``node`` and ``component_id``, without the least nodes themselves.

    ``edges`` has long columns ``a`` and ``b``; nulls, loops and repeats are ignored. Stars are
    rewritten in turn until nothing changes, which takes a number of steps that grows with the
    logarithm of the largest component. A node with very many neighbours is never gathered in one
    task: neighbours are reduced to a minimum before they are shuffled.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    mark = None
    while True:
        edges = written(_star(_star(edges, True), False), "components")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        mark = now
