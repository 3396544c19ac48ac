"""Packed points: exact sums, few distances, and the same centres for any partitioning."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from clumps.operators import chunks, kmeans
from clumps.operators.kmeans import centre_sums, fit_kmeans, fit_kmeans_groups, packed_points
from tests import bruteforce as bf


def made_up_points(n, seed=1):
    """Blobs with far outliers, and coordinates of very different size."""
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, (n, 2)) + 30 * rng.integers(0, 4, (n, 2))
    x[:: n // 10] *= 1e8 / 3
    x[1 :: n // 10] *= 1e-12
    return x


def test_means_are_exactly_rounded():
    x = made_up_points(3000)
    pick = np.arange(3000) % 3
    sums = chunks.carried(chunks.exact_sums(x, pick, 3))
    for k in range(3):
        exact = [Fraction(0) + sum(map(Fraction, x[pick == k, j].tolist())) for j in range(2)]
        assert chunks.mean(sums[k], 1000) == pytest.approx([float(total / 1000) for total in exact], rel=1e-15, abs=1e-18)


def test_most_points_skip_most_centres():
    """The possible centres of every chunk hold each point's nearest one, and are few."""
    x = made_up_points(40_000)
    centres = np.concatenate([x[5:30], x[:1]])
    nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    compared = 0
    for rows in chunks.chunks_of(x):
        may = chunks.possible_centres(x[rows].min(axis=0)[None], x[rows].max(axis=0)[None], centres)[0]
        assert may[nearest[rows]].all()
        compared += len(rows) * may.sum() if may.sum() > 1 else 0
    assert compared < 0.4 * len(x) * len(centres)


def test_centres_do_not_depend_on_partitions(spark, monkeypatch):
    x = made_up_points(5000)
    points = spark.createDataFrame([(k, *map(float, p), k % 3) for k, p in enumerate(x)], "point_id long, x double, y double, g int")
    expected = bf.kmeans(pd.DataFrame({"point_id": range(5000), "x": x[:, 0], "y": x[:, 1]}), 8, 20, 1e-4)[0]
    found = []
    for partitions, limit in ((1, 10_000), (3, 0), (8, 10_000)):
        monkeypatch.setattr(kmeans, "PARTIAL_LIMIT", limit)
        dealt = points.repartition(partitions)
        groups = sorted(map(tuple, fit_kmeans_groups(dealt, 4, ("g",)).collect()))
        found.append((fit_kmeans(dealt, 8), groups))
    assert found[0] == found[1] == found[2]
    assert np.allclose([place for _, place in found[0][0][()]], expected, rtol=1e-12)


def test_groups_within_a_task_need_no_rounds_on_the_cluster(spark, monkeypatch):
    """Both ways give the same centres to the last digit, and only groups over the limit use the cluster's rounds."""
    x = made_up_points(6000)
    sizes = np.searchsorted([100, 1100], np.arange(6000), "right")
    points = spark.createDataFrame([(k, *map(float, p), int(g)) for k, (p, g) in enumerate(zip(x, sizes))], "point_id long, x double, y double, g int")
    spread, fitted = kmeans.lloyd, []
    monkeypatch.setattr(kmeans, "lloyd", lambda points, start, *more: fitted.append(sorted(start)) or spread(points, start, *more))
    found = []
    for limit in (0, 1000, 10_000):
        monkeypatch.setattr(kmeans, "TASK_POINTS", limit)
        found.append(sorted(map(tuple, fit_kmeans_groups(points, 7, ("g",), 300, 0.0).collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == 21
    assert fitted == [[(0,), (1,), (2,)], [(2,)]]


def test_one_partial_sum_per_partition_and_centre(spark):
    points = spark.range(1000).coalesce(1).selectExpr("double(id) as x", "0d as y")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        models = {(): (np.array([0, 1]), np.array([[0.0, 0.0], [999.0, 0.0]]))}
        rows = centre_sums(packed_points(points, (), ("x", "y")), models, (), 2, partitions=1).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted((r["center_id"], r["n"]) for r in rows) == [(0, 500), (1, 500)]


def test_few_points_can_change_their_centre_late(spark, monkeypatch):
    """A fit too large for a task makes most rounds with the few points near borders, and ends with the same centres."""
    x = np.random.default_rng(5).uniform(0, 100, (30_000, 2))
    points = spark.createDataFrame(pd.DataFrame({"x": x[:, 0], "y": x[:, 1]})).coalesce(2)
    start = [(k, place) for k, place in enumerate(x[:4].tolist())]
    want, _, done = chunks.lloyd_rounds(x, x[:4], 500, 0.0, kmeans.ROUND_DIGITS)
    ahead, made = kmeans._rounds_ahead, []
    monkeypatch.setattr(kmeans, "_rounds_ahead", lambda *args: made.append(ahead(*args)) or made[-1])
    monkeypatch.setattr(kmeans, "TASK_POINTS", 6000)
    found = kmeans.lloyd(points, {(): start}, 500, 0.0)
    assert done and found == {(): list(enumerate(want.tolist()))}
    assert any(fits and fits[()][1] > 1 for fits, _ in made)
