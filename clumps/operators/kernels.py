"""NumPy kernels run inside Spark tasks by grouped ``applyInPandas`` calls.

Each kernel works on one bounded group that Spark has already shuffled
together (a pair of point blocks, the candidate edges of one group, or one
set of centres). They depend only on NumPy and pandas so they can be shipped
to Python workers by value.

Edge order everywhere is the strict total order (squared distance, smaller
id, larger id); under it the minimum spanning tree is unique, so every
partitioning of the work yields the same tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def squared_distances_from(cols: list[np.ndarray], point: np.ndarray, n: int) -> np.ndarray:
    """Squared distances of the first n rows to one point, summed in dimension order."""
    diff = cols[0][:n] - point[0]
    d2 = diff * diff
    for j in range(1, len(cols)):
        diff = cols[j][:n] - point[j]
        d2 = d2 + diff * diff
    return d2


def prim_mst(ids: np.ndarray, coords: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree of a complete Euclidean graph by Prim's algorithm.

    Works one distance row at a time, so memory is O(m). Returns the tree
    edges as (smaller id, larger id, squared distance).
    """
    m = len(ids)
    if m < 2:
        empty = np.empty(0, dtype=np.int64)
        return empty, empty.copy(), np.empty(0, dtype=np.float64)
    ids = np.asarray(ids, dtype=np.int64)
    coords = np.asarray(coords, dtype=np.float64)
    dims = coords.shape[1]
    # Remaining (not yet in the tree) vertices, compacted by swap-with-last.
    rem_ids = ids[1:].copy()
    rem_cols = [coords[1:, j].copy() for j in range(dims)]
    best = np.full(m - 1, np.inf)
    best_nb = np.full(m - 1, np.iinfo(np.int64).max, dtype=np.int64)
    cur_id = ids[0]
    cur_pt = coords[0].copy()
    out_lo = np.empty(m - 1, dtype=np.int64)
    out_hi = np.empty(m - 1, dtype=np.int64)
    out_w = np.empty(m - 1, dtype=np.float64)
    cnt = m - 1
    for step in range(m - 1):
        d2 = squared_distances_from(rem_cols, cur_pt, cnt)
        b = best[:cnt]
        nb = best_nb[:cnt]
        rid = rem_ids[:cnt]
        better = d2 < b
        eq = d2 == b
        if eq.any():
            lo_new = np.minimum(rid, cur_id)
            hi_new = np.maximum(rid, cur_id)
            lo_old = np.minimum(rid, nb)
            hi_old = np.maximum(rid, nb)
            better |= eq & ((lo_new < lo_old) | ((lo_new == lo_old) & (hi_new < hi_old)))
        np.copyto(b, d2, where=better)
        np.copyto(nb, cur_id, where=better)
        p = int(np.argmin(b))
        mn = b[p]
        ties = np.flatnonzero(b == mn)
        if len(ties) > 1:
            lo = np.minimum(rid[ties], nb[ties])
            hi = np.maximum(rid[ties], nb[ties])
            p = int(ties[np.lexsort((hi, lo))[0]])
        v_id = rid[p]
        u_id = nb[p]
        out_lo[step] = min(v_id, u_id)
        out_hi[step] = max(v_id, u_id)
        out_w[step] = mn
        cur_id = v_id
        cur_pt = np.array([c[p] for c in rem_cols])
        last = cnt - 1
        if p != last:
            rem_ids[p] = rem_ids[last]
            best[p] = best[last]
            best_nb[p] = best_nb[last]
            for c in rem_cols:
                c[p] = c[last]
        cnt -= 1
    return out_lo, out_hi, out_w


class DisjointSets:
    """Union-find over vertex indices 0..n-1 with path halving."""

    def __init__(self, n: int):
        self.parent = np.arange(n, dtype=np.int64)

    def find(self, a: int) -> int:
        parent = self.parent
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return int(a)

    def union(self, a: int, b: int) -> bool:
        ra, rb = self.find(a), self.find(b)
        if ra == rb:
            return False
        if ra < rb:
            self.parent[rb] = ra
        else:
            self.parent[ra] = rb
        return True

    def roots(self) -> np.ndarray:
        return np.array([self.find(i) for i in range(len(self.parent))], dtype=np.int64)


def kruskal(point_ids: np.ndarray, lo: np.ndarray, hi: np.ndarray, w: np.ndarray):
    """Minimum spanning forest of candidate edges, in ascending edge order.

    Duplicate candidates (the same edge found by several block pairs) are
    skipped because they close a cycle.
    """
    ids = np.unique(np.asarray(point_ids, dtype=np.int64))
    order = np.lexsort((hi, lo, w))
    lo, hi, w = lo[order], hi[order], w[order]
    a = np.searchsorted(ids, lo)
    b = np.searchsorted(ids, hi)
    ds = DisjointSets(len(ids))
    keep = np.zeros(len(lo), dtype=bool)
    need = len(ids) - 1
    found = 0
    for i in range(len(lo)):
        if found == need:
            break
        if ds.union(int(a[i]), int(b[i])):
            keep[i] = True
            found += 1
    return ids, lo[keep], hi[keep], w[keep]


def cut_labels(ids: np.ndarray, lo: np.ndarray, hi: np.ndarray, k: int) -> np.ndarray:
    """Cluster label (smallest member id) per id after dropping the k-1 last tree edges."""
    n = len(ids)
    kept = max(0, min(len(lo), n - k))
    ds = DisjointSets(n)
    a = np.searchsorted(ids, lo[:kept])
    b = np.searchsorted(ids, hi[:kept])
    for i in range(kept):
        ds.union(int(a[i]), int(b[i]))
    roots = ds.roots()
    # Unions always keep the smaller index as root, and ids are sorted, so
    # the root of every component is its smallest id.
    return ids[roots]


def block_pair_mst(pdf: pd.DataFrame, coords: list[str], keys: list[str]) -> pd.DataFrame:
    """Tree edges of the points of one block pair, tagged with the group and pair keys."""
    lo, hi, w = prim_mst(pdf["point_id"].to_numpy(), pdf[coords].to_numpy(dtype=np.float64))
    out = pd.DataFrame({"src": lo, "dst": hi, "d2": w})
    for i, key in enumerate(keys):
        out.insert(i, key, pdf[key].iloc[0] if len(pdf) else None)
    return out


def edge_forest(edges: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Minimum spanning forest of one group of candidate edges (a reduction step).

    An edge left out closes a cycle in which it is the heaviest, so it is in
    no minimum spanning tree of any superset: the forest keeps every tree edge.
    """
    lo = edges["src"].to_numpy(dtype=np.int64)
    hi = edges["dst"].to_numpy(dtype=np.int64)
    w = edges["d2"].to_numpy(dtype=np.float64)
    _, flo, fhi, fw = kruskal(np.concatenate([lo, hi]), lo, hi, w)
    out = pd.DataFrame({"src": flo, "dst": fhi, "d2": fw})
    for i, key in enumerate(keys):
        out.insert(i, key, edges[key].iloc[0] if len(edges) else None)
    return out


def tree_and_cut(edges: pd.DataFrame, points: pd.DataFrame, k, keys: list[str], mode: str) -> pd.DataFrame:
    """Kruskal over one group's candidate edges, then the single-linkage cut.

    ``mode='labels'`` returns point_id, cluster; ``mode='edges'`` returns the
    tree edges with their rank from the heaviest (1 = last in edge order);
    ``mode='multi'`` cuts the one tree at every k of a list (k, point_id,
    cluster), skipping any k larger than the group.
    """
    key_values = {}
    source = points if len(points) else edges
    for key in keys:
        key_values[key] = source[key].iloc[0] if len(source) else None
    ids, lo, hi, w = kruskal(
        points["point_id"].to_numpy(dtype=np.int64),
        edges["src"].to_numpy(dtype=np.int64),
        edges["dst"].to_numpy(dtype=np.int64),
        edges["d2"].to_numpy(dtype=np.float64),
    )
    if mode == "edges":
        rank = np.arange(len(lo), 0, -1, dtype=np.int64)
        out = pd.DataFrame({"src": lo, "dst": hi, "d2": w, "rank": rank})
    elif mode == "multi":
        parts = [
            pd.DataFrame({"k": np.int32(kk), "point_id": ids, "cluster": cut_labels(ids, lo, hi, kk)})
            for kk in k
            if kk <= len(ids)
        ]
        out = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"k": [], "point_id": [], "cluster": []})
        out["k"] = out["k"].astype("int32")
    else:
        out = pd.DataFrame({"point_id": ids, "cluster": cut_labels(ids, lo, hi, k)})
    for i, key in enumerate(keys):
        out.insert(i, key, key_values[key])
    return out


def merge_closest(ids: np.ndarray, coords: np.ndarray, k: int, reach: float = np.inf):
    """Median-linkage merging: join the closest pair at its unweighted midpoint until k remain.

    Merging ends earlier once the closest pair is more than ``reach`` apart.

    The closest pair is the smallest (Euclidean distance, lower id, higher
    id); the lower id moves to the midpoint and the higher id is dropped.
    Returns surviving ids, their coordinates, the absorbed counts, the merge
    list and the survivor of every original id.
    """
    order = np.argsort(ids, kind="stable")
    ids = np.asarray(ids, dtype=np.int64)[order]
    pts = np.asarray(coords, dtype=np.float64)[order].copy()
    n = len(ids)
    # For every centre its closest partner of a higher id. A distance may turn into a lower bound when
    # the partner moves or goes; it is looked up again only once it is the smallest of all.
    partner, closest = np.zeros(n, dtype=np.int64), np.full(n, np.inf)
    certain = np.ones(n, dtype=bool)
    alive = np.ones(n, dtype=bool)

    def look_up(i: int) -> None:
        certain[i] = True
        closest[i] = np.inf
        if i < n - 1:
            d = np.where(alive[i + 1 :], np.sqrt(squared_distances_from(list(pts[i + 1 :].T), pts[i], n - 1 - i)), np.inf)
            partner[i] = i + 1 + np.argmin(d)
            closest[i] = d[partner[i] - i - 1]

    for i in range(n):
        look_up(i)
    absorbed = np.zeros(n, dtype=np.int64)
    parent = np.arange(n)
    merges = []
    while len(merges) < n - k:
        i = int(np.argmin(closest))
        if not certain[i]:
            look_up(i)
            continue
        if closest[i] > reach:
            break
        j = int(partner[i])
        merges.append((len(merges) + 1, int(ids[i]), int(ids[j]), float(closest[i])))
        pts[i] = (pts[i] + pts[j]) / 2.0
        absorbed[i] += absorbed[j] + 1
        parent[j] = i
        alive[j] = False
        closest[j] = np.inf
        certain[:j] &= (partner[:j] != i) & (partner[:j] != j)
        moved = np.where(alive[:i], np.sqrt(squared_distances_from(list(pts[:i].T), pts[i], i)), np.inf)
        nearer = (moved < closest[:i]) | (certain[:i] & (moved == closest[:i]) & (i < partner[:i]))
        closest[:i] = np.where(nearer, moved, closest[:i])
        partner[:i][nearer] = i
        certain[:i] |= nearer
        look_up(i)

    def survivor(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    mapping = [(int(ids[i]), int(ids[survivor(i)])) for i in range(len(ids))]
    return ids[alive], pts[alive], absorbed[alive], merges, mapping


def silhouettes(pdf: pd.DataFrame, model: dict, fit_cols: list[str], label: str, coords: list[str], chunk: int = 1024) -> np.ndarray:
    """Squared-Euclidean silhouette of each row from cluster statistics.

    ``model`` maps a fit key to (labels ascending, sizes, means, spreads),
    where spread is the mean squared distance of a cluster's members to its
    mean. The mean squared distance from a point p to the members of C is
    ``d2(p, mean_C) + spread_C``; clusters are scanned in chunks so memory
    stays bounded however many clusters there are.
    """
    out = np.zeros(len(pdf))
    if not len(pdf):
        return out
    groups = [((), pdf.index)] if not fit_cols else pdf.groupby(fit_cols, sort=False, dropna=False).groups.items()
    for key, idx in groups:
        key = key if isinstance(key, tuple) else (key,)
        labels, sizes, means, spreads = model[key if fit_cols else ()]
        part = pdf.loc[idx]
        x = part[coords].to_numpy(dtype=np.float64)
        own = np.searchsorted(labels, part[label].to_numpy(dtype=np.int64))
        own_d = np.zeros(len(part))
        best_other = np.full(len(part), np.inf)
        for lo in range(0, len(labels), chunk):
            hi = min(len(labels), lo + chunk)
            d2 = None
            for j in range(x.shape[1]):
                diff = x[:, j : j + 1] - means[None, lo:hi, j]
                d2 = diff * diff if d2 is None else d2 + diff * diff
            d2 = d2 + spreads[None, lo:hi]
            mine = (own >= lo) & (own < hi)
            rows = np.flatnonzero(mine)
            own_d[rows] = d2[rows, own[rows] - lo]
            d2[rows, own[rows] - lo] = np.inf
            best_other = np.minimum(best_other, d2.min(axis=1))
        n_own = sizes[own].astype(np.float64)
        with np.errstate(divide="ignore", invalid="ignore"):
            a = n_own * own_d / (n_own - 1.0)
            b = best_other
            s = (b - a) / np.maximum(a, b)
        s[(n_own <= 1) | ~np.isfinite(b) | ((a == 0) & (b == 0))] = 0.0
        out[pdf.index.get_indexer(idx)] = s
    return out
