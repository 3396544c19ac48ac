"""Analyses on the given tables against plain NumPy results or the properties that they promise."""

import os

import numpy as np
import pandas as pd
import pytest

from clumps.plans import queries as q
from tests import bruteforce as bf

XY = ["x", "y"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def pts(folder):
    return bf.usable_points(folder)


@pytest.fixture(scope="module")
def truth(folder, pts):
    """Usable points with the current label of the tagger 'truth'."""
    tags = bf.table(folder, "point_tags").sort_values("tagged_at").drop_duplicates(["point_id", "tagger"], keep="last")
    tags = tags[(tags["tagger"] == "truth") & tags["cluster"].notna()]
    return pts.merge(tags[["point_id", "cluster"]], on="point_id").astype({"cluster": int})


@pytest.fixture(scope="module")
def picks(truth):
    """Farthest-first representatives per cluster: (point_id, place, distance that won the pick)."""
    out = {}
    for cluster, members in truth.groupby("cluster"):
        ids, x = members["point_id"].to_numpy(), members[XY].to_numpy(dtype=float)
        chosen = [(int(ids.max()), x[ids.argmax()], None)]
        while len(chosen) < 5:
            near = np.sqrt(np.min([(x[:, 0] - p[0]) ** 2 + (x[:, 1] - p[1]) ** 2 for _, p, _ in chosen], axis=0))
            far = max(range(len(ids)), key=lambda i: (near[i], ids[i]))
            if near[far] == 0:
                break
            chosen.append((int(ids[far]), x[far], near[far]))
        out[cluster] = chosen
    return out


def rows(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def nearest(x, centres):
    """Index of the nearest centre and the squared distance to it."""
    d2 = np.stack([((x - c) ** 2).sum(axis=1) for c in np.asarray(centres, dtype=float)], axis=1)
    return d2.argmin(axis=1), d2.min(axis=1)


def test_assembled_features(spark, folder):
    xy = bf.table(folder, "xy_points").drop_duplicates("point_id").set_index("point_id")
    got = rows(q.assemble_features(spark, folder), "point_id", "features", "usable")
    assert sorted(r[0] for r in got) == sorted(xy.index)
    for point_id, features, usable in got:
        want = xy.loc[point_id, XY].to_numpy(dtype=float)
        assert np.array_equal(np.array(features, dtype=float), want, equal_nan=True)
        assert usable == bool(np.isfinite(want).all())


def test_representatives(spark, folder, truth, picks):
    got = {(c, rank): (p, x, y, d) for c, rank, p, x, y, d in rows(q.scattered_representatives(spark, folder), "cluster", "rank", "point_id", "x", "y", "distance")}
    want = {(c, rank): (p, *place, d) for c, chosen in picks.items() for rank, (p, place, d) in enumerate(chosen)}
    assert got.keys() == want.keys()
    assert all(got[key][:3] == want[key][:3] for key in want)
    assert all(got[key][3] is None if key[1] == 0 else got[key][3] == pytest.approx(want[key][3], rel=1e-12) for key in want)

    distances = dict(rows(q.distance_to_representatives(spark, folder), "point_id", "distance"))
    assert len(distances) == len(truth)
    for cluster, members in truth.groupby("cluster"):
        d2 = nearest(members[XY].to_numpy(dtype=float), [place for _, place, _ in picks[cluster]])[1]
        assert [distances[p] for p in members["point_id"]] == pytest.approx(np.sqrt(d2).tolist(), rel=1e-9, abs=1e-12)


def test_shrunk_representatives_label_the_points(spark, folder, pts, picks):
    moved = {}
    for cluster, chosen in sorted(picks.items()):
        places = np.array([place for _, place, _ in chosen])
        moved |= {(cluster, rank): place for rank, place in enumerate(places + 0.2 * (places.mean(axis=0) - places))}
    got = {(c, rank): (x, y) for c, rank, x, y in rows(q.shrink_representatives(spark, folder), "cluster", "rank", "x", "y")}
    assert got.keys() == moved.keys()
    assert all(got[key] == pytest.approx(tuple(moved[key]), rel=1e-12) for key in moved)

    at, d2 = nearest(pts[XY].to_numpy(dtype=float), list(moved.values()))
    labels = [key[0] for key in moved]
    found = {p: (c, d) for p, c, d in rows(q.assign_nearest_representative(spark, folder), "point_id", "cluster", "d2")}
    assert [found[p][0] for p in pts["point_id"]] == [labels[i] for i in at]
    assert [found[p][1] for p in pts["point_id"]] == pytest.approx(d2.tolist(), rel=1e-9, abs=1e-12)


def test_merged_centres_and_relabelled_points(spark, folder, pts):
    sets = bf.table(folder, "center_sets")
    sets = sets[np.isfinite(sets["x"]) & np.isfinite(sets["y"])].drop_duplicates(["set_name", "center_id"])
    got = {(s, c): (x, y, n) for s, c, x, y, n in rows(q.merge_centers(spark, folder), "set_name", "center_id", "x", "y", "absorbed")}
    want, survivor, grid = {}, {}, None
    for name, centres in sets.sort_values("center_id").groupby("set_name"):
        ids = centres["center_id"].tolist()
        alive, merges = bf.merge(centres[XY].to_numpy(dtype=float).tolist(), 5)
        absorbed, parent = dict.fromkeys(alive, 0), {}
        for kept, lost, _ in merges:
            parent[lost] = kept
        for i in range(len(ids)):
            end = i
            while end in parent:
                end = parent[end]
            absorbed[end] += end != i
            if name == "grid25":
                survivor[ids[i]], grid = ids[end], centres
        want |= {(name, ids[i]): (*alive[i], absorbed[i]) for i in alive}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key], rel=1e-12) for key in want)

    at, _ = nearest(pts[XY].to_numpy(dtype=float), grid[XY])
    near = [grid["center_id"].iloc[i] for i in at]
    found = {p: (n, c) for p, n, c in rows(q.relabel_merged(spark, folder), "point_id", "nearest", "cluster")}
    assert found == {p: (n, survivor[n]) for p, n in zip(pts["point_id"], near)}


def test_points_survive_files(spark, folder, truth):
    back = sorted(rows(q.labeled_points_roundtrip(spark, folder), "x", "y", "cluster"))
    assert back == sorted(map(tuple, truth[[*XY, "cluster"]].itertuples(index=False)))
    points = q.read_points(spark, folder).toPandas().sort_values("point_id")
    assert points["point_id"].is_unique
    assert points[["file_path", "line_no"]].apply(tuple, axis=1).is_monotonic_increasing


def test_approximate_results_stay_near_exact_ones(spark, folder, pts):
    exact = (pts[XY] + 0.0).groupby(pts["dataset"]).apply(lambda g: len(g.drop_duplicates()))
    for dataset, distinct in rows(q.distinct_coordinates_approx(spark, folder).where("dataset is not null"), "dataset", "distinct_xy"):
        assert distinct == pytest.approx(exact[dataset], rel=0.05)
    sets = bf.table(folder, "center_sets")
    grid = sets[(sets["set_name"] == "grid25") & np.isfinite(sets["x"]) & np.isfinite(sets["y"])].drop_duplicates("center_id").sort_values("center_id")
    at, d2 = nearest(pts[XY].to_numpy(dtype=float), grid[XY])
    distances = pd.Series(np.sqrt(d2)).groupby(grid["center_id"].to_numpy()[at])
    for centre, n, *found in rows(q.distance_quantiles_approx(spark, folder), "center_id", "points", "q50", "q90", "q99"):
        mine = np.sort(distances.get_group(centre))
        assert n == len(mine)
        for share, value in zip((0.5, 0.9, 0.99), found):
            assert mine[max(0, int(n * share) - 1)] <= value * (1 + 1e-12) and value <= mine[min(n - 1, int(n * share) + 1)] * (1 + 1e-12)
