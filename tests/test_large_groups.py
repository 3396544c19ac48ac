"""Groups too large for one task, and models too large for the driver, give the same results as small ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clumps.operators import assign, kmeans, representatives
from clumps.operators.components import smallest_reachable
from clumps.operators.linkage import single_linkage, single_linkage_multi, spanning_tree
from clumps.plans.cure import fit_cure
from clumps.session import estimated_bytes
from tests import bruteforce as bf

SMALL_TASKS = {"block_size": 9, "fanout": 2, "task_blocks": 2}


@pytest.fixture(scope="module")
def grid(spark):
    """Made-up points on a coarse grid in two groups: many equal distances and repeated places."""
    rng = np.random.default_rng(3)
    rows = [("a" if i < 45 else "b", i, float(x), float(y)) for i, (x, y) in enumerate(rng.integers(0, 7, (60, 2)))]
    return rows, spark.createDataFrame([*rows, ("lone", 99, 1.0, 1.0)], "g string, point_id long, x double, y double").cache()


def parts(rows):
    for g in ("a", "b"):
        mine = [r for r in rows if r[0] == g]
        yield g, [r[1] for r in mine], np.array([r[2:] for r in mine])


def test_tree_and_ranks(grid):
    rows, points = grid
    got = {}
    for r in spanning_tree(points, by=("g",), **SMALL_TASKS).collect():
        got.setdefault(r["g"], []).append((-r["rank"], r["src"], r["dst"], r["d2"]))
    assert set(got) == {"a", "b"}
    for g, ids, xs in parts(rows):
        want = bf.mst(ids, xs)
        assert sorted(got[g]) == [(i - len(want), *edge) for i, edge in enumerate(want)]


def test_labels(grid):
    rows, points = grid
    got = {r["point_id"]: r["cluster"] for r in single_linkage(points, 4, by=("g",), **SMALL_TASKS).collect()}
    want = {99: 99}
    for _, ids, xs in parts(rows):
        want |= bf.single_linkage(ids, xs, 4)
    assert got == want


def test_several_cuts_skip_k_beyond_the_group(grid):
    rows, points = grid
    got = {}
    for r in single_linkage_multi(points, [1, 3, 20], by=("g",), **SMALL_TASKS).collect():
        got.setdefault((r["g"], r["k"]), {})[r["point_id"]] = r["cluster"]
    want = {("lone", 1): {99: 99}}
    for g, ids, xs in parts(rows):
        want |= {(g, k): bf.single_linkage(ids, xs, k) for k in (1, 3, 20) if k <= len(ids)}
    assert got == want


def test_models_that_stay_on_the_cluster(grid, monkeypatch):
    _, points = grid

    def labels():
        found = fit_cure(points, k=3, n_reps=4, fraction=1.0, by=("g",)).transform(points)
        return {r["point_id"]: (r["cluster"], r["d2"]) for r in found.collect()}

    want = labels()
    monkeypatch.setattr(assign, "MODEL_ROW_LIMIT", 5)
    monkeypatch.setattr(representatives, "MAX_REPRESENTATIVES", 5)
    got = labels()
    assert {p: c for p, (c, _) in got.items()} == {p: c for p, (c, _) in want.items()}
    assert all(got[p][1] == pytest.approx(want[p][1], abs=1e-12) for p in want)


def test_kmeans_models_that_stay_on_the_cluster(grid, monkeypatch):
    _, points = grid

    def centres(tol):
        found = kmeans.fit_kmeans_groups(points, 4, ("g",), max_iter=6, tol=tol).collect()
        return {(r["g"], r["center_id"]): (r["x"], r["y"]) for r in found}

    want = {tol: centres(tol) for tol in (0.0, 0.5)}
    monkeypatch.setattr(assign, "MODEL_ROW_LIMIT", 5)
    monkeypatch.setattr(kmeans, "MODEL_LIMIT", 5)
    monkeypatch.setattr(kmeans, "TASK_POINTS", 0)
    for tol, model in want.items():
        got = centres(tol)
        assert got.keys() == model.keys() and len(got) == 9
        assert all(got[c] == pytest.approx(model[c], abs=2e-9) for c in got)


def test_distances_to_a_large_model_are_held_in_parts(spark, monkeypatch):
    points = spark.range(500).selectExpr("id as point_id", "double(id % 50) as x", "double(id % 7) as y")
    model = spark.range(40).selectExpr("id as center_id", "double(id % 9 * 5) as x", "double(id % 4 * 2) as y")
    labels = lambda plan: sorted(map(tuple, assign.assign_nearest(points, model, plan=plan).collect()))
    want = labels("literal")
    monkeypatch.setattr(assign, "HELD_DISTANCES", 1000)
    assert labels("numpy") == want


def test_size_estimates_stay_small(spark):
    chain = spark.range(3000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = smallest_reachable(chain)
    assert found.where("component = 0").count() == 3001
    assert estimated_bytes(found) < 1 << 30
