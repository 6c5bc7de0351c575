"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.session import work_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) reaches: columns node, component.

    In every round each node joins the lowest of its neighbours and itself, in
    the order of their hashes, and the edges are renamed accordingly. Those within
    a merged node vanish, so the graph shrinks by a constant factor a round on
    average, long chains included. Edges and names are checkpointed, so what
    gives the edges runs once.
    """
    work_dir(edges.sparkSession)  # sets the checkpoint folder of local sessions
    edges = edges.select("a", "b").checkpoint()  # a frame of its own, so that Spark can drop its shuffles
    left = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    names = edges.select("a").union(edges.select("b")).distinct().select(F.col("a").alias("node"), F.col("a").alias("name")).checkpoint()
    order = F.xxhash64
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.struct(order("b").alias("order"), "b")).alias("low"))
        hooks = lowest.select(F.col("a").alias("name"), F.when(F.col("low.order") < order("a"), F.col("low.b")).otherwise(F.col("a")).alias("into")).checkpoint()
        moved = left.join(hooks.toDF("a", "new_a"), "a").join(hooks.toDF("b", "new_b"), "b").where("new_a <> new_b")
        left = moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct().checkpoint()
        names = names.join(hooks, "name", "left").select("node", F.coalesce("into", "name").alias("name")).checkpoint()
    smallest = names.groupBy("name").agg(F.min("node").alias("component"))
    return names.join(smallest, "name").select("node", "component")
