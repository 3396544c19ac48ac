"""NumPy kernels: spanning trees, cuts and centre merging against brute force."""

import itertools

import numpy as np
import pytest

from clumps.operators import kernels


def brute_mst(ids, pts):
    lo, hi, w = [], [], []
    for i, j in itertools.combinations(range(len(ids)), 2):
        d = pts[i] - pts[j]
        d2 = 0.0
        for t in range(len(d)):
            d2 = d2 + d[t] * d[t]
        lo.append(min(ids[i], ids[j]))
        hi.append(max(ids[i], ids[j]))
        w.append(d2)
    return kernels.kruskal(np.array(ids), np.array(lo, dtype=np.int64), np.array(hi, dtype=np.int64), np.array(w))


@pytest.mark.parametrize("seed", range(25))
def test_prim_equals_kruskal_on_tie_heavy_grids(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 60))
    pts = rng.integers(0, 6, size=(n, 2)).astype(float)
    ids = rng.choice(10_000, size=n, replace=False).astype(np.int64)
    lo, hi, w = kernels.prim_mst(ids, pts)
    _, blo, bhi, bw = brute_mst(ids, pts)
    order = np.lexsort((hi, lo, w))
    assert np.array_equal(lo[order], blo) and np.array_equal(hi[order], bhi) and np.array_equal(w[order], bw)


def test_chain_cut_gives_expected_clusters():
    # Points 0..6, 8, 9 on a line: the widest gap separates {8, 9}.
    xs = np.array([0, 1, 2, 3, 4, 5, 6, 8, 9], dtype=float)
    ids = np.arange(1, 10, dtype=np.int64)
    lo, hi, w = kernels.prim_mst(ids, np.c_[xs, np.zeros_like(xs)])
    sids, slo, shi, _ = kernels.kruskal(ids, lo, hi, w)
    labels = kernels.cut_labels(sids, slo, shi, 2)
    assert labels.tolist() == [1] * 7 + [8, 8]
    assert kernels.cut_labels(sids, slo, shi, 9).tolist() == ids.tolist()


def test_merge_midpoints_not_weighted_means():
    ids = np.arange(5)
    pts = np.array([[0.0, 0], [2, 0], [5, 0], [20, 0], [21, 0]])
    kept, coords, absorbed, merges, mapping = kernels.merge_closest(ids, pts, 2)
    assert [(m[1], m[2], m[3]) for m in merges] == [(3, 4, 1.0), (0, 1, 2.0), (0, 2, 4.0)]
    assert kept.tolist() == [0, 3]
    assert coords[:, 0].tolist() == [3.0, 20.5]
    assert absorbed.tolist() == [2, 1]
    assert dict(mapping) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3}


def test_merge_distance_can_fall_and_coincident_first():
    kept, coords, _, merges, _ = kernels.merge_closest(np.arange(3), np.array([[0.0, 0], [2, 0], [1, 1.8]]), 1)
    assert [(m[1], m[2]) for m in merges] == [(0, 1), (0, 2)]
    assert merges[1][3] < merges[0][3]
    assert coords.tolist() == [[1.0, 0.9]]
    _, _, _, merges, _ = kernels.merge_closest(np.arange(3), np.array([[0.0, 0], [0, 0], [5, 0]]), 2)
    assert merges == [(1, 0, 1, 0.0)]
    kept, _, _, merges, _ = kernels.merge_closest(np.arange(2), np.array([[0.0, 0], [5, 0]]), 3)
    assert merges == [] and kept.tolist() == [0, 1]


def test_merges_match_brute_force_and_take_little_memory():
    """Ties on a made-up grid, then so many centres that a distance table would need 3 GB."""
    import tracemalloc

    from tests import bruteforce as bf

    rng = np.random.default_rng(3)
    for k, centres in ((1, rng.integers(0, 6, (60, 2))), (7, rng.random((80, 3))), (2, np.zeros((9, 2)))):
        centres = centres.astype(float)
        alive, expected = bf.merge(centres, k)
        kept, coords, _, merges, _ = kernels.merge_closest(np.arange(len(centres)), centres, k)
        assert [m[1:] for m in merges] == expected and dict(zip(kept.tolist(), coords.tolist())) == alive
    tracemalloc.start()
    kernels.merge_closest(np.arange(20_000), rng.random((20_000, 2)), 19_000)
    assert tracemalloc.get_traced_memory()[1] < 20e6
    tracemalloc.stop()
