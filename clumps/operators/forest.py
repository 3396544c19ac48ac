"""Minimum spanning forests and their cuts as joins and aggregates.

For groups too large for one task: no step here brings a group's edges or
points together. Edges follow the strict order (squared distance, smaller
id, larger id), so the forest is unique and equals the one that a single
task would build.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clumps.operators.components import smallest_reachable
from clumps.session import bounded_broadcast, reliable_checkpoint, sized_checkpoint


def minimum_forest(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Borůvka's algorithm over candidate edges ``keys..., src, dst, d2``; returns the forest's edges.

    In each round every component takes its first edge to another one, and
    the components so joined become one. At least half of them disappear per round.
    """

    def node(name: str):
        return F.struct(*keys, F.col(name).alias("id"))

    left = sized_checkpoint(edges.select(node("src").alias("a"), node("dst").alias("b"), F.struct("d2", "src", "dst").alias("edge")))
    chosen = []
    while not left.isEmpty():
        both = left.union(left.select("b", "a", "edge"))
        first = both.groupBy("a").agg(F.min(F.struct("edge", "b")).alias("_first"))
        first = reliable_checkpoint(first.select("a", "_first.b", "_first.edge"))
        chosen.append(first.select(*[F.col(f"a.{k}").alias(k) for k in keys], "edge.src", "edge.dst", "edge.d2"))
        joined = smallest_reachable(first)
        from_a = joined.select(F.col("node").alias("a"), F.col("component").alias("to_a"))
        from_b = joined.select(F.col("node").alias("b"), F.col("component").alias("to_b"))
        left = left.join(from_a, "a").join(from_b, "b").where("to_a <> to_b")
        left = left.groupBy(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).agg(F.min("edge").alias("edge"))
        left = sized_checkpoint(left)
    if not chosen:
        return edges.select(*keys, "src", "dst", "d2").limit(0)
    # Two components that choose each other choose the same edge.
    return reliable_checkpoint(reduce(DataFrame.union, chosen).distinct())


def heaviest_first(forest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``rank`` to forest edges: 1 for the last of its group in edge order.

    One sort of all edges by range, then a count per partition and group, so a large group is
    ranked by many tasks.
    """
    ordered = forest.select(*keys, "src", "dst", "d2").orderBy(*keys, F.desc("d2"), F.desc("src"), F.desc("dst"))
    placed = reliable_checkpoint(ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos")))
    parts = placed.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)
    return placed.join(bounded_broadcast(parts), [*keys, "_part"]).select(*keys, "src", "dst", "d2", rank.alias("rank"))


def cut(forest: DataFrame, ids: DataFrame, keys: Sequence[str], ks: Sequence[int]) -> DataFrame:
    """Clusters left when each group's k-1 heaviest edges go: ``keys..., k, point_id, cluster``.

    ``ids`` (``keys..., point_id``) adds the points that no edge is left to. A group of at
    most k points gives singletons.
    """
    every_k = F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k")
    kept = heaviest_first(forest, keys).select("*", every_k).where("rank >= k")

    def node(name: str):
        return F.struct(*keys, "k", F.col(name).alias("id"))

    labels = smallest_reachable(kept.select(node("src").alias("a"), node("dst").alias("b")))
    labels = labels.select(
        *[F.col(f"node.{c}").alias(c) for c in (*keys, "k")], F.col("node.id").alias("point_id"), F.col("component.id").alias("cluster")
    )
    points = ids.select(*keys, "point_id", every_k)
    return points.join(labels, [*keys, "k", "point_id"], "left").select(
        *keys, "k", "point_id", F.coalesce("cluster", "point_id").alias("cluster")
    )
