"""Clustering analyses on the sf0.01 tables against plain NumPy versions."""

import os

import numpy as np
import pandas as pd
import pytest

from clumps.plans import queries as q
from tests import bruteforce as bf


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def pts(folder):
    return bf.usable_points(folder)


def test_cure_labels_and_model(spark, folder, pts):
    reps, labels = bf.cure(pts)
    got = {r["point_id"]: r["cluster"] for r in q.cure_labels(spark, folder).collect()}
    assert got == labels
    model = sorted((r["cluster"], r["rank"], r["point_id"], r["x"], r["y"]) for r in q.cure_model(spark, folder).collect())
    want = sorted((c, rank, pid, pt[0], pt[1]) for c, rank, pid, pt in reps)
    assert [m[:3] for m in model] == [w[:3] for w in want]
    assert np.allclose([m[3:] for m in model], [w[3:] for w in want], rtol=1e-12)


def test_cure_report_matches_labels(spark, folder, pts):
    _, labels = bf.cure(pts)
    df = pts.assign(cluster=pts["point_id"].map(labels))
    want = {}
    for c, g in df.groupby("cluster"):
        mx, my = g["x"].mean(), g["y"].mean()
        want[c] = (len(g), mx, my, float(((g["x"] - mx) ** 2 + (g["y"] - my) ** 2).sum()))
    got = {r["cluster"]: (r["size"], r["x"], r["y"], r["sse"]) for r in q.cure_report(spark, folder).collect()}
    assert set(got) == set(want)
    for c in want:
        assert got[c][0] == want[c][0]
        assert np.allclose(got[c][1:], want[c][1:], rtol=1e-9)


def test_single_linkage_and_tree(spark, folder, pts):
    s = bf.sample(pts, 0.01)
    ids, xs = s["point_id"].tolist(), s[["x", "y"]].to_numpy(dtype=float)
    want = bf.single_linkage(ids, xs, 5)
    got = {r["point_id"]: r["cluster"] for r in q.single_linkage_query(spark, folder).collect()}
    assert got == want and len(set(got.values())) == 5
    tree = bf.mst(ids, xs)
    edges = sorted((r["rank"], r["src"], r["dst"], r["d2"]) for r in q.mst_edges(spark, folder).collect())
    assert [(e[1], e[2], e[3]) for e in reversed(edges)] == tree


def test_kmeans_centers(spark, folder, pts):
    centres, pick, _ = bf.kmeans(pts, 5, 20, 1e-4)
    got = sorted((r["center_id"], r["x"], r["y"], r["size"]) for r in q.kmeans_centers(spark, folder).collect())
    assert np.allclose([g[1:3] for g in got], centres, rtol=1e-12)
    assert [g[3] for g in got] == np.bincount(pick, minlength=5).tolist()


def test_merge_history(spark, folder):
    cs = bf.table(folder, "center_sets")
    cs = cs[np.isfinite(cs["x"]) & np.isfinite(cs["y"])].drop_duplicates(["set_name", "center_id"])
    got = {}
    for r in q.merge_history(spark, folder).collect():
        got.setdefault(r["set_name"], []).append((r["step"], r["kept"], r["absorbed"], r["distance"]))
    for name, g in cs.groupby("set_name"):
        g = g.sort_values("center_id")
        centres = dict(zip(g["center_id"], g[["x", "y"]].to_numpy(dtype=float).tolist()))
        order = sorted(centres)
        alive, merges = bf.merge([centres[i] for i in order], 5)
        want = [(s + 1, order[a], order[b], d) for s, (a, b, d) in enumerate(merges)]
        have = sorted(got.get(name, []))
        assert [h[:3] for h in have] == [w[:3] for w in want]
        assert [h[3] for h in have] == pytest.approx([w[3] for w in want], rel=1e-12)


def test_silhouette_by_labels_exact(spark, folder, pts):
    tags = bf.table(folder, "point_tags").sort_values("tagged_at").drop_duplicates(["point_id", "tagger"], keep="last")
    got = {r["tagger"]: r["silhouette"] for r in q.silhouette_by_labels(spark, folder).collect()}
    tagger = "legacy-tool"
    t = tags[(tags["tagger"] == tagger) & tags["cluster"].notna()]
    df = pts.merge(t[["point_id", "cluster"]], on="point_id")
    x = df[["x", "y"]].to_numpy(dtype=float)
    lab = df["cluster"].to_numpy()
    labels = np.unique(lab)
    s = np.zeros(len(df))
    for i in range(len(df)):
        dd = (x[:, 0] - x[i, 0]) ** 2 + (x[:, 1] - x[i, 1]) ** 2
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = dd[own].sum() / (own.sum() - 1)
        b = min(dd[lab == c].mean() for c in labels if c != lab[i])
        s[i] = 0.0 if a == b == 0 else (b - a) / max(a, b)
    assert got[tagger] == pytest.approx(float(s.mean()), rel=1e-6)


def test_kmeans_by_dataset(spark, folder, pts):
    got = {}
    for r in q.kmeans_by_dataset(spark, folder).collect():
        got.setdefault(r["dataset"], []).append((r["center_id"], r["x"], r["y"], r["size"], r["cost"]))
    named = pts[pts["dataset"].notna()]
    assert set(got) == set(named["dataset"])
    for ds, g in named.groupby("dataset"):
        centres, pick, dist = bf.kmeans(g.reset_index(drop=True), min(5, len(g)), 20, 1e-4)
        rows = sorted(got[ds])
        assert np.allclose([r[1:3] for r in rows], centres, rtol=1e-12)
        assert [r[3] for r in rows] == np.bincount(pick, minlength=len(centres)).tolist()
        assert rows[0][4] == pytest.approx(float(dist.sum()), rel=1e-9)


def test_single_linkage_by_group(spark, folder, pts):
    got = {r["point_id"]: r["cluster"] for r in q.single_linkage_by_group(spark, folder).collect()}
    want = {}
    s = bf.sample(pts, 0.01)
    for _, g in s[s["dataset"].notna()].groupby("dataset"):
        want.update(bf.single_linkage(g["point_id"].tolist(), g[["x", "y"]].to_numpy(dtype=float), 5))
    assert got == want


def test_cure_by_dataset(spark, folder, pts):
    got = {r["point_id"]: r["cluster"] for r in q.cure_by_dataset(spark, folder).collect()}
    named = pts[pts["dataset"].notna()]
    want = {}
    for _, g in named.groupby("dataset"):
        g = g.reset_index(drop=True)
        if len(bf.sample(g, 0.02)) == 0:
            want.update({p: None for p in g["point_id"]})
            continue
        _, labels = bf.cure(g, fraction=0.02)
        want.update(labels)
    assert got == want


def test_adjusted_rand_index_overall(spark, folder, pts):
    _, labels = bf.cure(pts)
    tags = bf.table(folder, "point_tags").sort_values("tagged_at").drop_duplicates(["point_id", "tagger"], keep="last")
    truth = tags[(tags["tagger"] == "truth") & tags["cluster"].notna()].set_index("point_id")["cluster"]
    df = pts[pts["point_id"].isin(truth.index)].copy()
    df["a"] = df["point_id"].map(labels)
    df["b"] = df["point_id"].map(truth)

    def c2(m):
        return m * (m - 1) / 2.0

    n = len(df)
    s = sum(c2(v) for v in df.groupby(["a", "b"]).size())
    ra = sum(c2(v) for v in df.groupby("a").size())
    rb = sum(c2(v) for v in df.groupby("b").size())
    e = ra * rb / c2(n)
    m = (ra + rb) / 2.0
    want = 1.0 if m == e else (s - e) / (m - e)
    got = {r["scope"]: (r["points"], r["ari"]) for r in q.adjusted_rand_index(spark, folder).collect()}
    assert got["all"][0] == n
    assert got["all"][1] == pytest.approx(want, rel=1e-9)


def test_streamed_file_labels_equal_batch_labels(spark, folder):
    from pyspark.sql import functions as F

    from clumps.operators.assign import assign_nearest
    from clumps.sources import point_files as pf
    from clumps.sources.tables import read_table

    streamed = {(r["file_path"], r["line_no"]): r["cluster"] for r in q.label_files_stream(spark, folder).collect()}
    reps = q.cure_model(spark, folder).withColumn("_rep", F.col("cluster"))
    good = pf.parse_point_lines(read_table(spark, folder, "point_lines"))
    batch = assign_nearest(good, reps, ("x", "y"), "_rep", "cluster").collect()
    assert streamed == {(r["file_path"], r["line_no"]): r["cluster"] for r in batch}
