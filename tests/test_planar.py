"""Spanning trees of large groups in the plane equal brute force, for shapes that are hard to divide."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clumps.operators.linkage import candidate_edges, spanning_tree
from clumps.operators.planar import sector_distances, settled
from tests import bruteforce as bf

N = 400


def shapes():
    """Made-up points: even, tied, convex, with far outliers, on a line, in an L, and mostly in one place."""
    rng = np.random.default_rng(8)
    angle, step = np.linspace(0, 2 * np.pi, N, endpoint=False), np.arange(N, dtype=float)
    blobs = rng.normal(0, 1, (N, 2)) + 40 * rng.integers(0, 3, (N, 2))
    blobs[:5] *= 1e7
    return {
        "even": rng.random((N, 2)),
        "tied": rng.integers(0, 15, (N, 2)).astype(float),
        "ring": np.stack([np.cos(angle), np.sin(angle)], axis=1),
        "outliers": blobs,
        "line": np.stack([step, np.zeros(N)], axis=1),
        "corner": np.stack([np.maximum(step - N // 2, 0), np.maximum(N // 2 - step, 0)], axis=1),
        "one place": np.where(rng.random((N, 1)) < 0.8, 3.0, rng.integers(0, 9, (N, 2))),
    }


@pytest.fixture(scope="module")
def points(spark):
    rows = [(g, k, float(x), float(y)) for g, xs in shapes().items() for k, (x, y) in enumerate(xs)]
    return spark.createDataFrame(rows, "g string, point_id long, x double, y double").repartition(4).cache()


def test_trees_match_brute_force(points):
    got = {}
    for r in spanning_tree(points, by=("g",), block_size=30).collect():
        got.setdefault(r["g"], []).append((r["d2"], r["src"], r["dst"]))
    for g, xs in shapes().items():
        want = bf.mst(range(N), xs)
        assert sorted(got[g]) == sorted((e[2], e[0], e[1]) for e in want), g


def test_few_candidates(spark):
    """Points inside cells give tree edges only, so candidates hardly outnumber the points."""
    even = spark.range(20_000).select(F.col("id").alias("point_id"), F.rand(1).alias("x"), F.rand(2).alias("y"))
    assert candidate_edges(even, block_size=2048).count() < 30_000


def test_sectors_and_settling():
    xy = np.array([[0.0, 0.0], [2.0, 1.0], [-1.0, -3.0], [0.0, 5.0]])
    inf = np.inf
    assert sector_distances(xy)[0].tolist() == [10.0, inf, 25.0, inf, inf, inf, inf, 5.0]
    reach = np.full((1, 8), 1.0)
    inside = lambda *bounds: bool(settled(np.zeros((1, 2)), reach, np.array(bounds))[0])
    assert inside(-2, 2, -2, 2) and inside(-inf, 2, -2, inf) and not inside(-0.9, 2, -2, 2) and not inside(-2, 1, -2, 2)
    assert not settled(np.zeros((1, 2)), np.full((1, 8), inf), np.array([-inf, inf, -inf, 5.0]))[0]
