"""Connected components of a large graph by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.operators.sizing import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    """Every edge from both of its ends, as columns id and near."""
    return edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("near")))).alias("e")).select("e.*")


def connect(edges: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``, its least reachable id, of all nodes with an edge.

    ``edges`` has bigint columns a and b. Loops and nulls are ignored, repeats count
    once. In each round every node hangs its neighbours, and itself, on the least node
    it knows. Distances shrink until each component is a star around its least node.
    Rounds are written out, so a lost executor costs one round. A node with very many
    neighbours is only a frequent key of a join, which adaptive execution splits.
    """
    now = stored(edges.where("a != b").select(F.least("a", "b").alias("a"),
                                              F.greatest("a", "b").alias("b")).distinct(), "edges")
    while True:
        ways = _both_ways(now)
        least = ways.groupBy("id").agg(F.least(F.min("near"), "id").alias("hub"))
        hung = (now.join(least.withColumnRenamed("id", "b"), "b")
                .join(least.select(F.col("id").alias("a"), F.col("hub").alias("hub_a")), "a")
                .withColumn("top", F.least("hub", "hub_a")))
        # Both ends and both their hubs now hang on the lesser hub; "moved" marks changed edges.
        parts = hung.select("top", (F.col("top") != F.col("a")).alias("moved"),
                            F.explode(F.array("a", "b", "hub", "hub_a")).alias("id"))
        now = stored(parts.where("top != id").groupBy(F.col("top").alias("a"), F.col("id").alias("b"))
                     .agg(F.max("moved").alias("moved")), "stars")
        if not now.where("moved").limit(1).count():
            break
        now = now.select("a", "b")
    return now.select(F.explode(F.array(
        F.struct(F.col("b").alias("id"), F.col("a").alias("component")),
        F.struct(F.col("a").alias("id"), F.col("a").alias("component")))).alias("e")
        ).select("e.*").distinct()
