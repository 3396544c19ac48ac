"""CURE: clustering by scattered, shrunk representatives.

Fit (on a hash sample of the points):

1. single-linkage clustering of the sample cut at k clusters, each cluster
   named by its smallest sampled point_id;
2. up to ``n_reps`` farthest-first representatives per cluster;
3. each representative moved ``alpha`` of the way toward the mean of its
   cluster's representatives.

Labelling (over all points) gives each point the cluster of its nearest
moved representative (ties: smallest cluster id); the model is k x n_reps
rows, so labelling is a map over the points with generated literal
expressions, with no shuffle. With ``by`` (e.g. per data set) everything is
done per group at once and labelling joins each point to its own group's
representatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clumps.operators.assign import assign_nearest
from clumps.operators.linkage import DEFAULT_BLOCK_SIZE, single_linkage
from clumps.operators.representatives import scatter, shrink
from clumps.operators.sample import sample_points
from clumps.operators.stats import cluster_report
from clumps.session import persist


@dataclass
class CureModel:
    """Moved representatives: ``by..., cluster, rank, point_id, coords...``."""

    representatives: DataFrame
    coords: Sequence[str] = ("x", "y")
    by: Sequence[str] = field(default_factory=tuple)

    def transform(self, points: DataFrame, out: str = "cluster") -> DataFrame:
        """Label points with the cluster of their nearest representative; adds ``d2``."""
        reps = self.representatives.withColumn("_rep", F.col("cluster"))
        return assign_nearest(points, reps, self.coords, "_rep", out, by=self.by)

    def report(self, points: DataFrame) -> DataFrame:
        """Per cluster: size, centroid and squared error to the centroid."""
        return cluster_report(self.transform(points), "cluster", self.coords, self.by)

    def save(self, path: str) -> None:
        """Write the representatives as a Parquet table for later labelling jobs."""
        self.representatives.write.mode("errorifexists").parquet(path)

    @staticmethod
    def load(spark, path: str, coords: Sequence[str] = ("x", "y"), by: Sequence[str] = ()) -> "CureModel":
        return CureModel(spark.read.parquet(path), coords, tuple(by))


def cluster_sample(
    sample: DataFrame,
    k: int,
    coords: Sequence[str] = ("x", "y"),
    by: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    min_blocks: int = 1,
) -> DataFrame:
    """Sampled points with their single-linkage cluster: ``by..., point_id, coords..., cluster``."""
    labels = single_linkage(sample, k, coords, by, block_size, min_blocks)
    return sample.select(*by, "point_id", *coords).join(labels, [*by, "point_id"])


def representatives_of(labelled: DataFrame, n_reps: int, alpha: float, coords: Sequence[str] = ("x", "y"), by: Sequence[str] = ()) -> DataFrame:
    """Farthest-first representatives of labelled points, moved toward their mean."""
    reps = scatter(labelled, n_reps, "cluster", coords, by)
    return shrink(reps, alpha, "cluster", coords, by)


def fit_cure(
    points: DataFrame,
    k: int = 5,
    n_reps: int = 5,
    alpha: float = 0.2,
    fraction: float = 0.002,
    seed: int = 1,
    coords: Sequence[str] = ("x", "y"),
    by: Sequence[str] = (),
    sample_keys: Sequence[str] = ("point_id",),
    block_size: int = DEFAULT_BLOCK_SIZE,
    min_blocks: int = 1,
) -> CureModel:
    """Fit CURE on the hash sample of ``points``. Fewer than k sampled points is an error without ``by``."""
    sample = persist(sample_points(points, fraction, seed, sample_keys).select(*by, "point_id", *coords))
    try:
        labelled = persist(cluster_sample(sample, k, coords, by, block_size, min_blocks))
        try:
            reps = representatives_of(labelled, n_reps, alpha, coords, by)
        finally:
            labelled.unpersist()
    finally:
        sample.unpersist()
    return CureModel(reps, tuple(coords), tuple(by))
