"""Connected components of a link table, by repeated contraction on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clumps.session import sized_checkpoint


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) the smallest node reachable: (node, component).

    Nodes are numbers or structs of one type. Each round points every node at its smallest
    neighbour, follows the pointers to their ends by doubling, and joins the nodes that meet, so the number of
    steps grows with the logarithm of the longest chain. All state stays in checkpointed
    tables. Links to itself, repeated links and both directions of a link are allowed.
    """
    both = links.select("a", "b").where("a <> b")
    edges = sized_checkpoint(both.union(both.select("b", "a")).distinct())
    found = None
    while not edges.isEmpty():
        near = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        step = sized_checkpoint(near.select("node", F.least("node", "b").alias("last")))
        while True:
            after = step.select(F.col("node").alias("last"), F.col("last").alias("next"))
            jumped = sized_checkpoint(step.join(after, "last").select("node", F.col("next").alias("last"), (F.col("next") != F.col("last")).alias("moved")))
            step = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        from_a = step.select(F.col("node").alias("a"), F.col("last").alias("to_a"))
        from_b = step.select(F.col("node").alias("b"), F.col("last").alias("to_b"))
        edges = edges.join(from_a, "a").join(from_b, "b").where("to_a <> to_b")
        edges = sized_checkpoint(edges.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct())
        if found is None:
            found = step.select("node", F.col("last").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "last")
            found = found.join(moved, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
        found = sized_checkpoint(found)
    return found if found is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
