"""Scattered representatives of clusters (the CURE summary of a cluster).

Farthest-first traversal (Gonzalez): the first representative of a cluster
is its member with the largest point_id; every next one is the member
farthest from its nearest chosen representative (ties: largest point_id).
Picking stops after ``n_reps`` picks or when the farthest distance is 0,
so no point or location is picked twice.

All clusters advance together: each round is one broadcast join of the
labelled points with the (small) table of chosen representatives folded to
one array per cluster, and one grouped maximum with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from clumps.functions.distance import squared_distance
from clumps.session import bounded_broadcast, broadcast_rows, reliable_checkpoint

# Largest representative table held on the driver between rounds; a larger one stays on the cluster.
MAX_REPRESENTATIVES = 500_000


def _keys(by: Sequence[str], label: str) -> list[str]:
    return [*by, label]


def seed_representatives(labelled: DataFrame, label: str = "cluster", coords: Sequence[str] = ("x", "y"), by: Sequence[str] = ()) -> DataFrame:
    """Rank-0 representative per cluster: the member with the largest point_id."""
    top = F.max(F.struct("point_id", *coords))
    return labelled.groupBy(*_keys(by, label)).agg(top.alias("_r")).select(
        *_keys(by, label),
        F.lit(0).alias("rank"),
        F.col("_r.point_id").alias("point_id"),
        *[F.col(f"_r.{c}").alias(c) for c in coords],
        F.lit(None).cast("double").alias("distance"),
    )


def _fold(reps: DataFrame, keys: list[str], coords: Sequence[str]) -> DataFrame:
    return reps.groupBy(*keys).agg(F.collect_list(F.struct(*[F.col(c) for c in coords])).alias("_reps"))


def _nearest_rep_d2(coords: Sequence[str]) -> Column:
    def d2(r: Column) -> Column:
        return squared_distance([F.col(c) for c in coords], [r.getField(c) for c in coords])

    return F.array_min(F.transform(F.col("_reps"), d2))


def distance_to_representatives(
    labelled: DataFrame,
    reps: DataFrame,
    label: str = "cluster",
    coords: Sequence[str] = ("x", "y"),
    by: Sequence[str] = (),
    reps_are_small: bool = False,
) -> DataFrame:
    """Adds ``d2`` and ``distance`` to the nearest representative of the point's own cluster."""
    keys = _keys(by, label)
    folded = _fold(reps, keys, coords)
    side = F.broadcast(folded) if reps_are_small else bounded_broadcast(folded)
    joined = labelled.join(side, keys)
    return joined.withColumn("d2", _nearest_rep_d2(coords)).drop("_reps").withColumn("distance", F.sqrt("d2"))


def farthest_points(
    labelled: DataFrame,
    reps: DataFrame,
    label: str = "cluster",
    coords: Sequence[str] = ("x", "y"),
    by: Sequence[str] = (),
    reps_are_small: bool = False,
) -> DataFrame:
    """Per cluster, the member farthest from its nearest representative (ties: largest point_id).

    Clusters whose members all sit at distance 0 give no row.
    """
    keys = _keys(by, label)
    folded = _fold(reps, keys, coords)
    side = F.broadcast(folded) if reps_are_small else bounded_broadcast(folded)
    return _farthest_from_folded(labelled, side, keys, coords)


def _farthest_from_folded(labelled: DataFrame, folded: DataFrame, keys: list[str], coords: Sequence[str]) -> DataFrame:
    joined = labelled.join(folded, keys).withColumn("distance", F.sqrt(_nearest_rep_d2(coords)))
    best = F.max(F.struct("distance", "point_id", *coords))
    return (
        joined.groupBy(*keys)
        .agg(best.alias("_f"))
        .select(
            *keys,
            F.col("_f.point_id").alias("point_id"),
            *[F.col(f"_f.{c}").alias(c) for c in coords],
            F.col("_f.distance").alias("distance"),
        )
        .filter(F.col("distance") > 0)
    )


def scatter(
    labelled: DataFrame,
    n_reps: int = 5,
    label: str = "cluster",
    coords: Sequence[str] = ("x", "y"),
    by: Sequence[str] = (),
) -> DataFrame:
    """Up to ``n_reps`` farthest-first representatives per cluster.

    Returns ``by..., cluster, rank, point_id, coords..., distance`` where
    distance is the one that won the pick (null for rank 0). The chosen
    representatives (at most n_reps per cluster) are held on the driver
    between rounds, like the centres of a k-means fit, so each round is one
    Spark job and the plan never grows. Those of too many clusters are held in
    checkpointed tables instead.
    """
    if n_reps < 1:
        raise ValueError("n_reps must be at least 1")
    spark = labelled.sparkSession
    keys = _keys(by, label)
    cols = [*keys, "rank", "point_id", *coords, "distance"]
    seeds_df = seed_representatives(labelled, label, coords, by).select(*cols)
    schema = seeds_df.schema
    most = MAX_REPRESENTATIVES // n_reps
    rows = seeds_df.limit(most + 1).collect()
    if len(rows) > most:
        return _scatter_tables(labelled, seeds_df, n_reps, keys, coords)
    key_fields = [schema[k] for k in keys]
    rep_type = ArrayType(StructType([StructField(c, DoubleType()) for c in coords]))
    folded_schema = StructType(key_fields + [StructField("_reps", rep_type)])
    for rank in range(1, n_reps):
        # Fold the chosen representatives per cluster on the driver: the
        # table is small and already here, so no shuffle is needed for it.
        folded: dict = {}
        for r in rows:
            folded.setdefault(tuple(r[k] for k in keys), []).append(tuple(float(r[c]) for c in coords))
        reps = spark.createDataFrame([(*key, pts) for key, pts in folded.items()], folded_schema)
        side = broadcast_rows(reps, len(folded), row_bytes=64 + 16 * len(coords) * rank)
        picks = _farthest_from_folded(labelled, side, keys, coords)
        new = picks.withColumn("rank", F.lit(rank)).select(*cols).collect()
        if not new:
            break
        rows = rows + new
    return spark.createDataFrame(rows, schema)


def _scatter_tables(labelled: DataFrame, seeds: DataFrame, n_reps: int, keys: list[str], coords: Sequence[str]) -> DataFrame:
    """The rounds of ``scatter`` with the chosen representatives kept on the cluster."""
    reps = reliable_checkpoint(seeds)
    for rank in range(1, n_reps):
        picks = _farthest_from_folded(labelled, _fold(reps, keys, coords), keys, coords)
        picks = reliable_checkpoint(picks.withColumn("rank", F.lit(rank)).select(*reps.columns))
        if picks.isEmpty():
            break
        reps = reps.union(picks)
    return reps


def shrink(reps: DataFrame, alpha: float = 0.2, label: str = "cluster", coords: Sequence[str] = ("x", "y"), by: Sequence[str] = ()) -> DataFrame:
    """Moves each representative r to ``r + alpha * (m - r)``, m the mean of its cluster's representatives."""
    keys = _keys(by, label)
    means = reps.groupBy(*keys).agg(*[F.avg(c).alias(f"_m_{c}") for c in coords])
    a = F.lit(float(alpha))
    moved = reps.join(means, keys)
    return moved.select(
        *keys,
        "rank",
        "point_id",
        *[(F.col(c) + a * (F.col(f"_m_{c}") - F.col(c))).alias(c) for c in coords],
    )
