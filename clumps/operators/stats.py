"""Cluster statistics: sizes, centroids and squared errors.

The squared error of a cluster against its own mean is computed in one
pass from the population variance, ``sse = n * sum_d var_pop(c_d)``. Spark's
central-moment aggregate merges partial results with the parallel update
of Chan et al., so the value is exact up to rounding, independent of
partitioning, and needs neither a second scan nor a join of centroids back
to the points. Means are plain ``avg`` (sum / count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def centroids(labelled: DataFrame, label: str = "cluster", coords: Sequence[str] = ("x", "y"), by: Sequence[str] = ()) -> DataFrame:
    """Size and coordinate means per cluster."""
    return labelled.groupBy(*by, label).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in coords]
    )


def cluster_report(labelled: DataFrame, label: str = "cluster", coords: Sequence[str] = ("x", "y"), by: Sequence[str] = ()) -> DataFrame:
    """Size, centroid and squared error to the centroid per cluster."""
    n = F.count(F.lit(1))
    spread = None
    for c in coords:
        term = F.var_pop(c)
        spread = term if spread is None else spread + term
    return labelled.groupBy(*by, label).agg(
        n.alias("size"),
        *[F.avg(c).alias(c) for c in coords],
        (spread * n).alias("sse"),
    )


def sse_to_centroids(labelled: DataFrame, label: str = "cluster", coords: Sequence[str] = ("x", "y"), by: Sequence[str] = ()) -> DataFrame:
    """Total within-cluster squared error per ``by`` group, with cluster and point counts."""
    report = cluster_report(labelled, label, coords, by)
    return report.groupBy(*by).agg(
        F.count(F.lit(1)).alias("clusters"),
        F.sum("size").alias("points"),
        F.sum("sse").alias("sse"),
    )


def nearest_report(assigned: DataFrame, label: str = "center_id", coords: Sequence[str] = ("x", "y"), by: Sequence[str] = ()) -> DataFrame:
    """Per assigned centre: how many points fall to it and their summed squared distance."""
    return assigned.groupBy(*by, label).agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("d2").alias("sse"),
        *[F.avg(c).alias(f"mean_{c}") for c in coords],
    )


def cost(points: DataFrame, centers: DataFrame, coords: Sequence[str] = ("x", "y"), id_col: str = "center_id") -> float:
    """K-means cost: the sum over points of the squared distance to the nearest centre."""
    from clumps.operators.assign import assign_nearest

    total = assign_nearest(points, centers, coords, id_col).agg(F.sum("d2")).first()[0]
    return float(total) if total is not None else 0.0
