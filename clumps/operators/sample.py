"""Reproducible samples and deterministic starting points.

``sample_points`` is a Bernoulli sample decided per row by a hash of the
seed and the row key, so it is identical on any partitioning and a larger
fraction keeps a superset. ``smallest_hash`` picks the k rows with the
smallest hash value (ties by key) per group: a top-k that Spark runs as a
partial limit per partition before the shuffle, so only k rows per group
and partition move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clumps.functions.hashing import hash_value, sample_predicate


def sample_points(points: DataFrame, fraction: float, seed: int = 1, keys: Sequence[str] = ("point_id",)) -> DataFrame:
    """Rows whose hash of (seed, keys) falls below ``fraction * 2^32``."""
    return points.filter(sample_predicate(fraction, seed, keys))


def smallest_hash(
    points: DataFrame,
    k: int,
    seed: int = 1,
    keys: Sequence[str] = ("point_id",),
    by: Sequence[str] = (),
    order: Sequence[str] | None = None,
) -> DataFrame:
    """The k rows per group with the smallest hash (ties by ``order``), numbered 0..k-1 as ``pick``."""
    order = list(order or keys)
    h = hash_value(seed, *keys)
    ranked = points.withColumn("_h", h)
    if not by:
        top = ranked.orderBy("_h", *order).limit(k)
        w = Window.orderBy("_h", *order)
        return top.withColumn("pick", (F.row_number().over(w) - 1).cast("bigint")).drop("_h")
    w = Window.partitionBy(*by).orderBy("_h", *order)
    # Filtering on row_number() itself lets Spark apply a per-partition group
    # limit before the shuffle, so only k rows per group and partition move.
    return (
        ranked.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .withColumn("pick", (F.col("_rn") - 1).cast("bigint"))
        .drop("_h", "_rn")
    )
