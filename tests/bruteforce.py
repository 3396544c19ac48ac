"""Plain NumPy/pandas versions of the clustering analyses, for comparison in tests.

Written for clarity on small inputs: O(n^2) pair loops, no Spark.
"""

from __future__ import annotations

import hashlib
import itertools
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def usable_points(folder: str) -> pd.DataFrame:
    xy = table(folder, "xy_points")
    ok = np.isfinite(xy["x"].astype(float)) & np.isfinite(xy["y"].astype(float))
    return xy[ok].drop_duplicates("point_id").sort_values("point_id").reset_index(drop=True)


def md5_value(seed: int, key) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16)


def sample(pts: pd.DataFrame, fraction: float, seed: int = 1) -> pd.DataFrame:
    if "sample_key" in pts.columns:
        keys = pts["sample_key"].tolist()
    else:
        keys = [int(p) for p in pts["point_id"]]
    keep = [md5_value(seed, key) < fraction * 2**32 for key in keys]
    return pts[keep].reset_index(drop=True)


def d2(a, b) -> float:
    total = 0.0
    for u, v in zip(a, b):
        total = total + (u - v) * (u - v)
    return total


def mst(ids, coords):
    edges = sorted(
        (d2(coords[i], coords[j]), min(ids[i], ids[j]), max(ids[i], ids[j]))
        for i, j in itertools.combinations(range(len(ids)), 2)
    )
    parent = {i: i for i in ids}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    tree = []
    for w, a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            tree.append((a, b, w))
    return tree


def single_linkage(ids, coords, k):
    tree = mst(ids, coords)
    keep = tree[: max(0, len(ids) - k)]
    parent = {i: i for i in ids}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b, _ in keep:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def cure(pts: pd.DataFrame, k=5, n_reps=5, alpha=0.2, fraction=0.002, seed=1, coords=("x", "y")):
    """Returns (moved representatives as a list of (cluster, rank, point_id, coords), labels dict)."""
    s = sample(pts, fraction, seed)
    ids = s["point_id"].tolist()
    xs = s[list(coords)].to_numpy(dtype=float)
    labels = single_linkage(ids, xs, k)
    members: dict = {}
    for i, pid in enumerate(ids):
        members.setdefault(labels[pid], []).append((pid, xs[i]))
    reps = []
    for c, mem in members.items():
        chosen = [max(mem, key=lambda m: m[0])]
        while len(chosen) < n_reps:
            best = None
            for pid, pt in mem:
                dist = np.sqrt(min(d2(pt, r[1]) for r in chosen))
                if best is None or (dist, pid) > (best[0], best[1]):
                    best = (dist, pid, pt)
            if best[0] == 0:
                break
            chosen.append((best[1], best[2]))
        mean = [sum(r[1][j] for r in chosen) / len(chosen) for j in range(len(coords))]
        for rank, (pid, pt) in enumerate(chosen):
            moved = [pt[j] + alpha * (mean[j] - pt[j]) for j in range(len(coords))]
            reps.append((c, rank, pid, moved))
    all_x = pts[list(coords)].to_numpy(dtype=float)
    out = {}
    for pid, pt in zip(pts["point_id"].tolist(), all_x):
        out[pid] = min((d2(pt, r[3]), r[0]) for r in reps)[1]
    return reps, out


def round9(v: float) -> float:
    return float(Decimal(repr(v)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP))


def kmeans(pts: pd.DataFrame, k: int, max_iter: int, tol: float, seed: int = 1, coords=("x", "y")):
    keys = dict(zip(pts["point_id"], pts["sample_key"] if "sample_key" in pts.columns else pts["point_id"]))
    order = sorted(pts["point_id"].tolist(), key=lambda p: (md5_value(seed, keys[p]), p))[:k]
    by_id = pts.set_index("point_id")
    centres = [[float(by_id.loc[p, c]) for c in coords] for p in order]
    x = pts[list(coords)].to_numpy(dtype=float)
    for _ in range(max_iter):
        dd = np.stack([sum((x[:, j] - v) * (x[:, j] - v) for j, v in enumerate(c)) for c in centres], axis=1)
        pick = np.argmin(dd, axis=1)
        new = []
        for j, c in enumerate(centres):
            m = x[pick == j]
            new.append(c if len(m) == 0 else [round(v, 9) for v in m.mean(axis=0).tolist()])
        moved = max(d2(a, b) for a, b in zip(centres, new))
        centres = new
        if moved <= tol * tol:
            break
    dd = np.stack([sum((x[:, j] - v) * (x[:, j] - v) for j, v in enumerate(c)) for c in centres], axis=1)
    pick = np.argmin(dd, axis=1)
    return centres, pick, dd[np.arange(len(x)), pick]


def merge(centres, k):
    alive = {i: list(c) for i, c in enumerate(centres)}
    merges = []
    while len(alive) > k:
        best = min((np.sqrt(d2(alive[a], alive[b])), a, b) for a, b in itertools.combinations(sorted(alive), 2))
        dist, a, b = best
        merges.append((a, b, dist))
        alive[a] = [(alive[a][j] + alive[b][j]) / 2.0 for j in range(len(alive[a]))]
        del alive[b]
    return alive, merges
