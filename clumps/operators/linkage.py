"""Distributed Euclidean single-linkage clustering.

Single linkage cut at k clusters is the minimum spanning tree less its k-1
heaviest edges. Under the strict edge order (squared distance, smaller id,
larger id) the tree is unique, which makes the result independent of
partitioning. The plan, per group (a data set, an order priority, or the
whole input):

1. Count the group and split it into ``B = ceil(n / block_size)`` blocks by a
   hash of ``point_id``.
2. Send each point to the B-1 block pairs it belongs to (``explode``), and
   shuffle by (group, block pair). Every pair of points meets in exactly the
   pairs of their blocks.
3. In each block pair, a NumPy Prim's algorithm (``applyInPandas``) emits the
   tree of that pair's points. By the cycle property the union of these
   trees contains the group's tree, and holds about ``n * B`` edges instead
   of ``n^2 / 2``.
   Large groups take another way to the same candidates, which compares only points that
   can be joined by a tree edge: by cells in the plane (``clumps.operators.planar``), by
   bounding boxes in more dimensions (``clumps.operators.boxes``).
4. The candidates become the tree, which is cut at its heaviest k-1 edges;
   clusters are named by their smallest member id. Groups of up to
   ``task_blocks`` blocks do this in one task each (Kruskal over a ``cogroup``
   of edges and points). If any group is larger, joins and aggregates do it
   (``clumps.operators.forest``), and no task holds a whole group.

Where block pairs are used, the O(n^2) distance work is spread over ``B^2 / 2`` tasks of
bounded size, and the shuffle carries ``n * B`` point copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clumps.operators import kernels
from clumps.operators.boxes import box_candidates
from clumps.operators.forest import cut, heaviest_first, minimum_forest
from clumps.operators.planar import planar_candidates
from clumps.session import bounded_broadcast, persist

DEFAULT_BLOCK_SIZE = 8192
# Groups of more blocks than this are divided into cells of so many points instead.
PLANE_BLOCKS = 8
CELL_POINTS = 2048
# Block pairs merged per reduction level of the candidate edges.
DEFAULT_FANOUT = 4
# Most blocks whose points one task may hold as edges (half a million points).
DEFAULT_TASK_BLOCKS = 64
_GROUP = "_group"


def _spark_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def _with_blocks(points: DataFrame, keys: list[str], block_size: int, min_blocks: int) -> tuple[DataFrame, int]:
    """Points copied to each block pair they belong to, and the largest block count of any group."""
    counts = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.greatest(F.lit(min_blocks), F.ceil(F.col("_n") / F.lit(float(block_size)))).cast("int")
    counts = counts.select(*keys, F.least(blocks, F.col("_n").cast("int")).alias("_B"))
    counts = persist(counts.select(*keys, F.greatest(F.col("_B"), F.lit(1)).alias("_B")))
    most = counts.agg(F.max("_B")).first()[0] or 1
    with_b = points.join(bounded_broadcast(counts), keys)
    block = F.pmod(F.xxhash64(F.col("point_id")), F.col("_B").cast("long")).cast("int")
    with_b = with_b.withColumn("_blk", block)
    pairs = F.when(
        F.col("_B") == 1, F.array(F.struct(F.lit(0).alias("bi"), F.lit(0).alias("bj")))
    ).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("_B") - 1), lambda j: j != F.col("_blk")),
            lambda j: F.struct(F.least(j, F.col("_blk")).alias("bi"), F.greatest(j, F.col("_blk")).alias("bj")),
        )
    )
    out = with_b.withColumn("_pair", F.explode(pairs)).select(
        *keys, "point_id", *[c for c in with_b.columns if c not in (*keys, "point_id", "_B", "_blk")],
        F.col("_pair.bi").alias("_bi"), F.col("_pair.bj").alias("_bj"),
    )
    return out, int(most)


def _finite(points: DataFrame, coords: Sequence[str]) -> DataFrame:
    """Only points whose every coordinate is a finite double take part."""
    pred = None
    for c in coords:
        p = F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))
        pred = p if pred is None else pred & p
    return points.filter(pred)


def _prepare(points: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return points, list(by)
    return points.withColumn(_GROUP, F.lit(0)), [_GROUP]


def _candidates(pts: DataFrame, keys: list[str], coords, block_size, min_blocks, fanout, task_blocks) -> tuple[DataFrame, int]:
    """Candidate edges of prepared points, and the largest block count of any group."""
    paired, blocks = _with_blocks(pts, keys, block_size, min_blocks)
    if len(coords) == 2 and blocks > max(PLANE_BLOCKS, min_blocks):
        plane = pts.select(*keys, "point_id", *(F.col(c).cast("double").alias(a) for c, a in zip(coords, "xy")))
        edges, left = planar_candidates(plane, keys, min(block_size, CELL_POINTS))
        if left is not None:
            edges = edges.union(_block_edges(_with_blocks(left, keys, block_size, 1), keys, ["x", "y"], fanout, task_blocks))
        return edges, blocks
    if len(coords) > 2 and blocks > max(PLANE_BLOCKS, min_blocks):
        return box_candidates(pts, keys, coords, min(block_size, CELL_POINTS)), blocks
    return _block_edges((paired, blocks), keys, list(coords), fanout, task_blocks), blocks


def _block_edges(blocks_of_points: tuple[DataFrame, int], keys: list[str], coord_list: list[str], fanout: int, task_blocks: int) -> DataFrame:
    """Trees of all block pairs, merged level by level."""
    paired, blocks = blocks_of_points
    key_fields = ", ".join(f"`{k}` {_spark_type(paired, k)}" for k in keys)
    schema = f"{key_fields}, _bi int, _bj int, src bigint, dst bigint, d2 double"
    pair_keys = [*keys, "_bi", "_bj"]

    def run(pdf):
        return kernels.block_pair_mst(pdf, coord_list, pair_keys)

    def reduce(pdf):
        return kernels.edge_forest(pdf, pair_keys)

    edges = paired.groupBy(*pair_keys).applyInPandas(run, schema=schema)
    span, width = blocks, fanout
    while span > fanout and width <= task_blocks:
        edges = edges.withColumn("_bi", (F.col("_bi") / fanout).cast("int")).withColumn("_bj", (F.col("_bj") / fanout).cast("int"))
        edges = edges.groupBy(*pair_keys).applyInPandas(reduce, schema=schema)
        span, width = math.ceil(span / fanout), width * fanout
    return edges.drop("_bi", "_bj")


def candidate_edges(
    points: DataFrame,
    coords: Sequence[str] = ("x", "y"),
    by: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    min_blocks: int = 1,
    fanout: int = DEFAULT_FANOUT,
    task_blocks: int = DEFAULT_TASK_BLOCKS,
) -> DataFrame:
    """A superset of each group's spanning tree, reduced to a few forests per group.

    Block-pair trees are merged level by level: pairs of blocks are grouped
    into pairs of super-blocks of ``fanout`` blocks each, and every group
    keeps only its minimum spanning forest, until one super-block pair is
    left per group or a super-block would hold more than ``task_blocks``
    blocks. No task ever holds more than about ``fanout`` times the
    points of the blocks it covers in edges.
    """
    pts, keys = _prepare(_finite(points.select(*by, "point_id", *coords), coords), by)
    return _candidates(pts, keys, coords, block_size, min_blocks, fanout, task_blocks)[0]


def _tree_step(points: DataFrame, coords, by, block_size, min_blocks, k, mode: str, fanout: int, task_blocks: int) -> DataFrame:
    pts, keys = _prepare(_finite(points.select(*by, "point_id", *coords), coords), by)
    edges, blocks = _candidates(pts, keys, coords, block_size, min_blocks, fanout, task_blocks)
    ids = pts.select(*keys, "point_id")
    if blocks > task_blocks:
        out = _distributed_tree_step(edges, ids, keys, k, mode)
        return out if by else out.drop(_GROUP)
    key_fields = ", ".join(f"`{k_}` {_spark_type(pts, k_)}" for k_ in keys)
    if mode == "edges":
        schema = f"{key_fields}, src bigint, dst bigint, d2 double, rank bigint"
    elif mode == "multi":
        schema = f"{key_fields}, k int, point_id bigint, cluster bigint"
    else:
        schema = f"{key_fields}, point_id bigint, cluster bigint"

    def run(edge_pdf, point_pdf):
        return kernels.tree_and_cut(edge_pdf, point_pdf, k, keys, mode)

    out = edges.groupBy(*keys).cogroup(ids.groupBy(*keys)).applyInPandas(run, schema=schema)
    return out.drop(_GROUP) if not by else out


def _distributed_tree_step(edges: DataFrame, ids: DataFrame, keys: list[str], k, mode: str) -> DataFrame:
    """What ``kernels.tree_and_cut`` returns, for groups too large for one task."""
    tree = minimum_forest(edges, keys)
    if mode == "edges":
        return heaviest_first(tree, keys)
    if mode == "labels":
        return cut(tree, ids, keys, [k]).drop("k")
    sizes = ids.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return cut(tree, ids, keys, k).join(bounded_broadcast(sizes), keys).where("k <= _n").drop("_n")


def single_linkage(
    points: DataFrame,
    k: int,
    coords: Sequence[str] = ("x", "y"),
    by: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    min_blocks: int = 1,
    require_k: bool | None = None,
    fanout: int = DEFAULT_FANOUT,
    task_blocks: int = DEFAULT_TASK_BLOCKS,
) -> DataFrame:
    """Single-linkage labels cut at k clusters: ``by..., point_id, cluster``.

    Without ``by`` the whole input is one group and fewer than k points is an
    error. With ``by``, a group of at most k points gives singletons.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if require_k is None:
        require_k = not by
    if require_k:
        n = _finite(points, coords).count()
        if n < k:
            raise ValueError(f"single linkage needs at least k={k} points, got {n}")
    return _tree_step(points, coords, by, block_size, min_blocks, k, "labels", fanout, task_blocks)


def spanning_tree(
    points: DataFrame,
    coords: Sequence[str] = ("x", "y"),
    by: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    min_blocks: int = 1,
    fanout: int = DEFAULT_FANOUT,
    task_blocks: int = DEFAULT_TASK_BLOCKS,
) -> DataFrame:
    """Minimum spanning tree edges ``by..., src, dst, d2, rank`` (rank 1 = heaviest)."""
    return _tree_step(points, coords, by, block_size, min_blocks, 1, "edges", fanout, task_blocks)


def single_linkage_multi(
    points: DataFrame,
    ks: Sequence[int],
    coords: Sequence[str] = ("x", "y"),
    by: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
    min_blocks: int = 1,
    fanout: int = DEFAULT_FANOUT,
    task_blocks: int = DEFAULT_TASK_BLOCKS,
) -> DataFrame:
    """Labels for several cluster counts from one spanning tree: ``by..., k, point_id, cluster``.

    A k larger than its group gives no rows for that group.
    """
    return _tree_step(points, coords, by, block_size, min_blocks, [int(v) for v in ks], "multi", fanout, task_blocks)


def blocks_for(n: int, block_size: int = DEFAULT_BLOCK_SIZE) -> int:
    """Number of blocks a group of n points is split into."""
    return max(1, math.ceil(n / block_size))


__all__ = ["single_linkage", "single_linkage_multi", "spanning_tree", "candidate_edges", "blocks_for"]
