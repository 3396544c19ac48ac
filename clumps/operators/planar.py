"""Candidate edges of Euclidean minimum spanning trees in the plane, without comparing all pairs.

Points are divided into rectangular cells of bounded size, and each cell's own
tree is computed. Seen from a point u, take the eight sectors of 45 degrees. If
v and w lie in one sector and v is nearer, then w is nearer to v than to u, so
the edge from u to w closes a cycle as its longest edge and is in no minimum tree.
A point is therefore settled once each sector, up to its nearest known point, lies
inside the cell. Only the others, near cell borders, go on to the next level with
new cells. A tree edge between two cells joins two such points, and the tree of
any set of points that holds both ends holds the edge, so no edge is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clumps.operators import kernels
from clumps.session import reliable_checkpoint, sized_checkpoint

BOUNDS = ("x0", "x1", "y0", "y1")
# Most parts that one pass divides a cell into, and most passes (two per pair of axes do for 4096 cells).
PARTS = 64
PASSES = 40


def planar_candidates(points: DataFrame, keys: Sequence[str], cell_points: int) -> tuple[DataFrame, DataFrame | None]:
    """Candidate edges ``keys..., src, dst, d2`` and the points left to compare with one another.

    ``points`` has ``keys..., point_id, x, y`` with finite coordinates. Points are left (otherwise
    None) when a level settles hardly any, as on a large exact circle; the edges
    of any spanning tree of these then complete the candidates.
    """
    places = points.groupBy(*keys, "x", "y").agg(F.min("point_id").alias("first"), F.count(F.lit(1)).alias("n"))
    places = reliable_checkpoint(places)
    repeated = points.join(places.where("n > 1"), [*keys, "x", "y"]).where("point_id <> first")
    repeated = repeated.select(*keys, F.col("first").alias("src"), F.col("point_id").alias("dst"), F.lit(0.0).alias("d2"))

    key_fields = "".join(f"`{k}` {points.schema[k].dataType.simpleString()}, " for k in keys)
    schema = f"{key_fields}src bigint, dst bigint, d2 double, x double, y double, reach array<double>"
    cell = [*keys, *BOUNDS]
    left = places.select(*keys, F.col("first").alias("point_id"), "x", "y", F.array_repeat(F.lit(float("inf")), 8).alias("reach"))
    edges, count = [], left.count()
    while count:
        # Cells are small tables but much work, so their tasks must not be merged by size.
        tasks = max(int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // (64 * cell_points))
        cells = _in_cells(left, keys, cell_points).repartition(tasks, *cell)
        level = cells.groupBy(*cell).applyInPandas(lambda pdf: cell_tree(pdf, keys), schema)
        level = sized_checkpoint(level)
        edges.append(level.where("reach is null").select(*keys, "src", "dst", "d2"))
        left = level.where("reach is not null").select(*keys, F.col("src").alias("point_id"), "x", "y", "reach")
        before, count = count, left.count()
        if count > 0.8 * before:
            break
    return reduce(DataFrame.union, [*edges, repeated]), left.drop("reach") if count else None


def _in_cells(points: DataFrame, keys: Sequence[str], cell_points: int) -> DataFrame:
    """Adds the bounds of each point's cell (lower ones inclusive), which together cover the plane."""
    infinity = float("inf")
    rows = points.select("*", *[F.lit(-infinity if b.endswith("0") else infinity).alias(b) for b in BOUNDS])
    cell = [*keys, *BOUNDS]
    fractions = [i / PARTS for i in range(1, PARTS)]
    for turn in range(PASSES):
        axis = "xy"[turn % 2]
        low, high = f"{axis}0", f"{axis}1"
        stats = rows.groupBy(*cell).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx(axis, fractions).alias("cuts"), F.min(axis).alias("least"), F.avg(axis).alias("middle")
        )
        ratio = F.col("n") / cell_points
        parts = F.least(F.lit(PARTS), F.ceil(ratio if turn % 2 else F.sqrt(ratio))).cast("int")
        chosen = F.transform(F.sequence(F.lit(1), parts - 1), lambda i: F.get("cuts", (i * PARTS / parts).cast("int") - 1))
        # When most points share the lowest coordinate, the mean still parts them.
        chosen = F.when(F.array_max(chosen) > F.col("least"), chosen).otherwise(F.array("middle"))
        stats = sized_checkpoint(stats.where(F.col("n") > 2 * cell_points).select(*cell, chosen.alias("cuts")))
        if stats.isEmpty():
            break
        rows = rows.join(stats, cell, "left")
        below = F.array_max(F.filter("cuts", lambda c: c <= F.col(axis)))
        above = F.array_min(F.filter("cuts", lambda c: c > F.col(axis)))
        rows = rows.withColumns({low: F.coalesce(below, low), high: F.coalesce(above, high)}).drop("cuts")
    return rows


def cell_tree(cell: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    """The tree edges of one cell's points, then its unsettled points (``src``) with their reach."""
    ids, xy = cell["point_id"].to_numpy(), cell[["x", "y"]].to_numpy()
    src, dst, d2 = kernels.prim_mst(ids, xy)
    out = pd.DataFrame({"src": src, "dst": dst, "d2": d2, "x": np.nan, "y": np.nan, "reach": None})
    bounds = cell[list(BOUNDS)].iloc[0].to_numpy(float)
    if np.isfinite(bounds).any():
        reach = np.minimum(np.stack(cell["reach"].to_numpy()), sector_distances(xy))
        rows = np.flatnonzero(~settled(xy, reach, bounds))
        rest = pd.DataFrame({"src": ids[rows], "dst": ids[rows], "d2": 0.0, "x": xy[rows, 0], "y": xy[rows, 1], "reach": list(reach[rows])})
        out = pd.concat([out, rest], ignore_index=True) if len(out) else rest
    for i, key in enumerate(keys):
        out.insert(i, key, cell[key].iloc[0])
    return out


def sector_distances(xy: np.ndarray) -> np.ndarray:
    """For each point the squared distance to its nearest other point in each of the eight sectors.

    Sector number: 4 if to the right, plus 2 if upwards, plus 1 if more sideways than up or down.
    """
    x, y = xy.T
    nearest = np.full((len(x), 8), np.inf)
    for k in range(0, len(x), 128):
        dx, dy = x - x[k : k + 128, None], y - y[k : k + 128, None]
        sector = 4 * (dx > 0) + 2 * (dy > 0) + (np.abs(dx) > np.abs(dy))
        d2 = dx * dx + dy * dy
        own = np.arange(len(d2))
        d2[own, own + k] = np.inf
        for s in range(8):
            nearest[k : k + 128, s] = np.min(d2, axis=1, where=sector == s, initial=np.inf)
    return nearest


def settled(xy: np.ndarray, reach: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether all sectors of a point, as far as they reach, lie inside the bounds."""
    radius = np.sqrt(reach) * (1 + 1e-9)
    inside = np.ones(len(xy), bool)
    for s in range(8):
        for axis, positive, long in ((0, s & 4, s & 1), (1, s & 2, not s & 1)):
            extent = radius[:, s] * (1.0 if long else np.sqrt(0.5) * (1 + 1e-9))
            low, high = bounds[2 * axis : 2 * axis + 2]
            if positive:
                inside &= (xy[:, axis] + extent < high) | (high == np.inf)
            else:
                inside &= xy[:, axis] - extent >= low
    return inside
