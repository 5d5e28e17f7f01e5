"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.scratch import stored


def _star(edges: DataFrame, *, large: bool) -> DataFrame:
    """Point neighbours at the smallest node around each node.

    The large star moves the neighbours above a node, the small star those
    below it. Edges are (high, low) pairs with high > low.
    """
    if large:
        near = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        hub = near.groupBy("node").agg(F.min("other").alias("hub")).withColumn("hub", F.least("node", "hub"))
        moved = near.where("other > node").join(hub, "node").select(F.col("other").alias("high"), F.col("hub").alias("low"))
    else:
        hub = edges.groupBy("high").agg(F.min("low").alias("hub"))
        moved = edges.join(hub, "high").select(
            F.explode(F.array(F.struct(F.col("low").alias("high"), F.col("hub").alias("low")),
                              F.struct("high", F.col("hub").alias("low")))).alias("e")).select("e.*")
    return moved.where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge but the smallest of its component.

    ``edges`` has two bigint columns; loops and repeats are harmless. The
    component is its smallest node. Alternating large and small stars turn
    every component into one star, in rounds that grow with the logarithm of
    its size; each round is written, and no node's neighbours are collected.
    """
    a, b = edges.columns
    now = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "edges")
    while True:
        after = stored(_star(_star(now, large=True), large=False), "edges")
        # Every star is final once each node has one edge and no hub is below another.
        if after.groupBy("high").count().where("count > 1").isEmpty() and \
                after.join(after.select(F.col("high").alias("low")), "low", "left_semi").isEmpty():
            return after.select(F.col("high").alias("node"), F.col("low").alias("component"))
        now = after
