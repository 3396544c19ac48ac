"""Fits on orders, vectors and data sets, and measures of their quality, against plain NumPy results."""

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
def orders(folder):
    """Orders placed by price and date."""
    o = bf.table(folder, "orders")
    days = (pd.to_datetime(o["o_orderdate"]) - pd.Timestamp("1995-01-01")).dt.days
    places = pd.DataFrame({"point_id": o["o_orderkey"], "x": o["o_totalprice"].astype(float) / 10000.0, "y": days / 50.0, "priority": o["o_orderpriority"]})
    return places.dropna(subset=XY).reset_index(drop=True)


@pytest.fixture(scope="module")
def vectors(folder):
    """Usable embeddings with a column per dimension, and the names of these columns."""
    e = bf.table(folder, "embeddings").dropna(subset=["embedding"])
    e = e[[np.isfinite(np.array(v, dtype=float)).all() for v in e["embedding"]]]
    e = e[e["embedding"].map(len) == e["embedding"].map(len).mode()[0]]
    values = np.stack(e["embedding"].to_numpy()).astype(float)
    names = [f"v{i}" for i in range(values.shape[1])]
    return pd.DataFrame(values, columns=names).assign(point_id=e["vec_id"].to_numpy()), names


def squared(x, centres):
    return np.stack([((x - np.array(c)) ** 2).sum(axis=1) for c in centres], axis=1)


def test_single_linkage_by_priority(spark, folder, orders):
    want = {}
    for priority, group in orders.groupby("priority"):
        labels = bf.single_linkage(group["point_id"].tolist(), group[XY].to_numpy(), 5)
        want |= {point: (priority, cluster) for point, cluster in labels.items()}
    assert {r[0]: (r[1], r[2]) for r in q.single_linkage_by_priority(spark, folder).collect()} == want


def test_cure_labels_of_vectors(spark, folder, vectors):
    points, names = vectors
    _, want = bf.cure(points, fraction=0.2, coords=names)
    assert {r["vec_id"]: r["cluster"] for r in q.cure_labels_vectors(spark, folder).collect()} == want


def test_silhouettes_of_a_sweep(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sample = bf.sample(bf.usable_points(folder), 0.01)
    x = sample[XY].to_numpy(dtype=float)
    between = squared(x, x)
    got = {r["k"]: (r["silhouette"], r["cost"]) for r in q.silhouette_sweep(spark, folder).collect()}
    assert sorted(got) == list(range(2, 11))
    for k, found in got.items():
        _, at, d2 = bf.kmeans(sample, k, 20, 1e-4)
        sizes = np.bincount(at, minlength=k)
        used = np.flatnonzero(sizes)
        totals = np.stack([between[:, at == c].sum(axis=1) for c in used], axis=1)
        own = at[:, None] == used
        a = totals[own] / np.maximum(sizes[at] - 1, 1)
        b = np.where(own, np.inf, totals / sizes[used]).min(axis=1)
        s = np.where((sizes[at] > 1) & (np.maximum(a, b) > 0), (b - a) / np.maximum(np.maximum(a, b), 1e-300), 0.0)
        assert found == pytest.approx((s.mean(), d2.sum()), rel=1e-6)


def test_purity_of_cure_clusters(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    points = bf.usable_points(folder)
    tags = bf.table(folder, "point_tags").query("tagger == 'truth'").sort_values("tagged_at").drop_duplicates("point_id", keep="last")
    truth = tags.dropna(subset=["cluster"]).set_index("point_id")["cluster"]
    labels, want = bf.cure(points)[1], []
    truth = truth[truth.index.isin(list(labels))].astype(int)
    both = pd.DataFrame({"cluster": [labels[p] for p in truth.index], "truth": truth.to_numpy()})
    for cluster, mine in both.groupby("cluster")["truth"]:
        counts = mine.value_counts()
        want.append((cluster, len(mine), min(counts[counts == counts.max()].index), counts.max() / len(mine)))
    assert sorted(tuple(r) for r in q.cluster_purity(spark, folder).collect()) == want


def test_cure_report_by_dataset(spark, folder):
    points, want = bf.usable_points(folder), []
    for dataset, group in points[points["dataset"].notna()].groupby("dataset"):
        group = group.reset_index(drop=True)
        if len(bf.sample(group, 0.02)):
            clusters = group["point_id"].map(bf.cure(group, fraction=0.02)[1])
            for cluster, mine in group.groupby(clusters):
                x = mine[XY].to_numpy(dtype=float)
                want.append((dataset, cluster, len(x), *x.mean(axis=0), ((x - x.mean(axis=0)) ** 2).sum()))
    got = sorted(tuple(r) for r in q.cure_report_by_dataset(spark, folder).collect())
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3:] for r in got], [r[3:] for r in want], rtol=1e-9, atol=1e-6)
