"""Comparing and scoring clusterings.

* contingency tables between two labellings of the same points;
* the adjusted Rand index, from the contingency counts alone;
* the mean squared-Euclidean silhouette, computed exactly from cluster
  statistics instead of all point pairs: with d2 the squared distance,
  ``sum_{q in C} d2(p, q) = |C| * (d2(p, mean_C) + var_C)`` where var_C is the
  mean squared distance of C's members to their mean. Each point then needs
  only the statistics of every cluster (one row per cluster, shipped to the
  tasks), so the cost is O(n * clusters) with no pairwise join;
* purity of clusters against reference labels.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clumps.operators import kernels
from clumps.session import collect_bounded

# Largest number of clusters whose statistics are shipped to every task.
MAX_CLUSTERS = 1_000_000


def contingency(labelled: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Number of points per (label a, label b) pair that occurs."""
    return labelled.groupBy(*by, a, b).agg(F.count(F.lit(1)).alias("points"))


def _pairs(c: Column) -> Column:
    return c.cast("double") * (c.cast("double") - F.lit(1.0)) / F.lit(2.0)


def adjusted_rand_index(table: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """ARI per ``by`` group from a contingency table with a ``points`` column."""
    s = table.groupBy(*by).agg(F.sum(_pairs(F.col("points"))).alias("S"), F.sum("points").alias("n"))
    ra = table.groupBy(*by, a).agg(F.sum("points").alias("m")).groupBy(*by).agg(F.sum(_pairs(F.col("m"))).alias("A"))
    rb = table.groupBy(*by, b).agg(F.sum("points").alias("m")).groupBy(*by).agg(F.sum(_pairs(F.col("m"))).alias("B"))
    if by:
        # Null-safe keys: a null group (e.g. points without a data set) is a group too.
        ra = ra.select(*[F.col(k).alias(f"_a_{k}") for k in by], "A")
        rb = rb.select(*[F.col(k).alias(f"_b_{k}") for k in by], "B")
        joined = s.join(ra, [F.col(k).eqNullSafe(F.col(f"_a_{k}")) for k in by])
        joined = joined.join(rb, [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in by])
    else:
        joined = s.crossJoin(ra).crossJoin(rb)
    # A group of one point has no pairs; guard the division (ANSI mode raises on it).
    total = _pairs(F.col("n"))
    e = F.when(total == 0, F.lit(0.0)).otherwise(F.col("A") * F.col("B") / total)
    m = (F.col("A") + F.col("B")) / F.lit(2.0)
    ari = F.when(m == e, F.lit(1.0)).otherwise((F.col("S") - e) / (m - e))
    return joined.select(*by, F.col("n").alias("points"), ari.alias("ari"))


def cluster_moments(labelled: DataFrame, label: str, coords: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per cluster: size, mean and mean squared distance to the mean.

    A cluster whose members all share one location gets that location as
    its mean and an exact zero spread, so coincident clusters compare equal.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in coords:
        aggs += [F.avg(c).alias(f"m_{c}"), F.var_pop(c).alias(f"v_{c}"), F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    stats = labelled.groupBy(*by, label).agg(*aggs)
    single = None
    for c in coords:
        same = F.col(f"lo_{c}") == F.col(f"hi_{c}")
        single = same if single is None else single & same
    spread = None
    for c in coords:
        spread = F.col(f"v_{c}") if spread is None else spread + F.col(f"v_{c}")
    return stats.select(
        *by,
        F.col(label).alias("label"),
        "n",
        *[F.when(single, F.col(f"lo_{c}")).otherwise(F.col(f"m_{c}")).alias(f"m_{c}") for c in coords],
        F.when(single, F.lit(0.0)).otherwise(spread).alias("spread"),
    )


def silhouette_values(labelled: DataFrame, label: str = "cluster", coords: Sequence[str] = ("x", "y"), by: Sequence[str] = ()) -> DataFrame:
    """Per point squared-Euclidean silhouette ``s``; 0 for singletons, a = b = 0, or one cluster.

    Cluster statistics (one row per cluster) are collected under a size
    check; the points stream through a NumPy kernel in Arrow batches.
    """
    stats = collect_bounded(cluster_moments(labelled, label, coords, by), MAX_CLUSTERS, "cluster statistics")
    grouped: dict = {}
    for r in stats:
        grouped.setdefault(tuple(r[b] for b in by), []).append(r)
    model = {}
    for key, rows in grouped.items():
        rows.sort(key=lambda r: r["label"])
        model[key] = (
            np.array([r["label"] for r in rows], dtype=np.int64),
            np.array([r["n"] for r in rows], dtype=np.int64),
            np.array([[r[f"m_{c}"] for c in coords] for r in rows], dtype=np.float64),
            np.array([r["spread"] for r in rows], dtype=np.float64),
        )
    fit_cols, coord_list = list(by), list(coords)
    schema = StructType(list(labelled.schema.fields) + [StructField("silhouette", DoubleType())])

    def run(batches):
        for pdf in batches:
            pdf = pdf.reset_index(drop=True)
            pdf["silhouette"] = kernels.silhouettes(pdf, model, fit_cols, label, coord_list)
            yield pdf

    return labelled.mapInPandas(run, schema)


def mean_silhouette(labelled: DataFrame, label: str = "cluster", coords: Sequence[str] = ("x", "y"), by: Sequence[str] = ()) -> DataFrame:
    """Mean silhouette per ``by`` group, with point and cluster counts."""
    vals = silhouette_values(labelled, label, coords, by)
    return vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(label).alias("clusters"),
        F.avg("silhouette").alias("silhouette"),
    )


def purity(labelled: DataFrame, cluster: str, truth: str) -> DataFrame:
    """Per cluster: counted points, the most frequent truth label (ties: smallest) and its share."""
    counts = labelled.groupBy(cluster, truth).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(cluster).orderBy(F.col("c").desc(), F.col(truth).asc())
    totals = counts.groupBy(cluster).agg(F.sum("c").alias("points"))
    top = counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return top.join(totals, cluster).select(
        cluster, "points", F.col(truth).alias("top_truth"), (F.col("c") / F.col("points")).alias("purity")
    )
