"""Spanning trees of large groups in three and more dimensions equal brute force, with few comparisons."""

import os
import subprocess
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from clumps.operators.boxes import cell_parts, near_parts
from clumps.operators.linkage import spanning_tree
from clumps.operators.merge import closest_pair
from clumps.operators.planar import cell_tree
from tests import bruteforce as bf

N = 250


def shapes():
    """Made-up points: tied, with far outliers, on a line, mostly in one place, and hardly any."""
    rng = np.random.default_rng(8)
    blobs = rng.normal(0, 1, (N, 3)) + 40 * rng.integers(0, 3, (N, 3))
    blobs[:5] *= 1e7
    line = np.arange(N, dtype=float)
    return {
        "tied": rng.integers(0, 5, (N, 3)).astype(float),
        "outliers": blobs,
        "line": np.stack([line, 0 * line, 2 * line], axis=1),
        "one place": np.where(rng.random((N, 1)) < 0.8, 3.0, rng.integers(0, 9, (N, 3))),
        "pair": rng.random((2, 3)),
        "single": rng.random((1, 3)),
    }


def test_trees_match_brute_force(spark):
    rows = [(g, k, *map(float, x)) for g, xs in shapes().items() for k, x in enumerate(xs)]
    points = spark.createDataFrame(rows, "g string, point_id long, x double, y double, z double").repartition(4)
    got = {}
    for r in spanning_tree(points, coords=("x", "y", "z"), by=("g",), block_size=20).collect():
        got.setdefault(r["g"], []).append((r["d2"], r["src"], r["dst"]))
    for g, xs in shapes().items():
        want = bf.mst(range(len(xs)), xs)
        assert sorted(got.get(g, [])) == sorted((e[2], e[0], e[1]) for e in want), g


def test_far_parts_are_not_compared():
    """Of 1000 unit boxes in a lattice, each meets only its 26 neighbours, though all are joined."""
    low = np.stack(np.meshgrid(*[np.arange(10.0)] * 3), axis=-1).reshape(-1, 3)
    parts = pd.DataFrame({"g": 1, "part": np.arange(1000), "step2": 0.01, "low": list(low), "high": list(low + 0.95)})
    order = np.lexsort(low.T)
    ways = pd.DataFrame({"src": order[:-1], "dst": order[1:], "d2": 0.01})
    ways.loc[np.abs(low[order[1:]] - low[order[:-1]]).sum(axis=1) > 1, "d2"] = 0.02
    assert len(near_parts(parts, ways, ["g"])) < 13 * 1000


def test_tasks_run_without_the_package(tmp_path):
    """What is sent to workers brings its own code."""
    plane = pd.DataFrame({"point_id": [1, 2], "x": [0.0, 1.0], "y": 0.0, "x0": -np.inf, "x1": np.inf, "y0": -np.inf, "y1": np.inf, "g": 1})
    space = pd.DataFrame({"point_id": [1, 2], "at": [np.zeros(3), np.ones(3)], "g": 1})
    job = tmp_path / "job"
    job.write_bytes(cloudpickle.dumps([(cell_tree, plane), (cell_parts, space)]))
    code = "import pickle, sys; print([len(f(rows, ['g'])) for f, rows in pickle.load(open(sys.argv[1], 'rb'))], 'clumps' in sys.modules)"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code, str(job)], cwd=tmp_path, env=env, capture_output=True, text=True, check=True)
    assert done.stdout.split("\n")[0] == "[1, 3] False"


def test_closest_pair_of_many_points(spark):
    """Of equally close pairs on a made-up grid the first by ids; single centres have no pair."""
    rng = np.random.default_rng(1)
    sets = {"tied": rng.permutation(400).reshape(-1, 1) // np.array([20, 1]) % 20 * 3.0, "random": rng.random((500, 2)), "one": np.zeros((1, 2))}
    rows = [(name, k, *map(float, x)) for name, xs in sets.items() for k, x in enumerate(xs)]
    got = closest_pair(spark.createDataFrame(rows, "s string, center_id long, x double, y double"), by=("s",)).collect()
    for name in ("tied", "random"):
        xs = sets[name]
        want = min((float(np.sqrt(bf.d2(xs[a], xs[b]))), a, b) for a in range(len(xs)) for b in range(a + 1, len(xs)))
        assert [(r["distance"], r["left"], r["right"]) for r in got if r["s"] == name] == [want]
    assert len(got) == 2
