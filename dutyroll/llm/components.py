"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connect(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``left, right``; the component is its smallest node.

    Each round points every node to the smallest node it can see, then follows
    that pointer once more, so long chains shrink by half each time.  The state
    is checkpointed after each round.
    """
    both = edges.unionByName(edges.select(F.col("right").alias("left"), F.col("left").alias("right"))).checkpoint()
    state = both.groupBy("left").agg(F.least(F.min("right"), F.first("left")).alias("component")).select(
        F.col("left").alias("node"), "component").checkpoint()
    while True:
        seen = (both.join(state, F.col("right") == F.col("node")).groupBy("left").agg(F.min("component").alias("near")))
        nearest = state.join(seen, F.col("node") == F.col("left")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        pointers = state.select(F.col("node").alias("via"), F.col("component").alias("further"))
        moved = nearest.join(pointers, F.col("near") == F.col("via"), "left").select(
            "node", "old", F.least("near", F.coalesce("further", "near")).alias("component")).checkpoint()
        state = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return state
