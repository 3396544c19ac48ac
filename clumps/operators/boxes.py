"""Candidate edges of Euclidean minimum spanning trees in any dimension, without comparing all pairs.

Points are divided into cells of bounded size. Each cell's own tree is computed and cut
at its few exceptionally long edges, which gives compact parts. Some known distances then join all parts
to one spanning tree of the group. An edge that is longer than every step
of another way between its ends closes a cycle as its longest edge, so it is in
no minimum tree. Two parts are therefore compared only if their bounding boxes
lie within the longest step of the known way between them, and then only with their points
that lie so close to the other box. In low dimensions most pairs of parts are ruled out; where all
boxes overlap, as among random directions in 64 dimensions, all pairs remain.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clumps.operators import kernels
from clumps.session import bounded_broadcast, reliable_checkpoint

# Parts that one pass divides a cell into, and most passes.
PARTS = 4
PASSES = 40
# Most cells of a group: beyond, cells grow, since one task holds all boxes of a group.
MAX_CELLS = 8192
# Edges this many times longer than the cell's median are cut, up to so many.
LONG_EDGE = 4.0
MAX_CUTS = 15
# Points of each part that are tried for a short way to another part.
NEAREST = 256
# Distances are compared with some room for rounding.
_ROOM = 1 + 1e-9


def box_candidates(points: DataFrame, keys: Sequence[str], coords: Sequence[str], cell_points: int) -> DataFrame:
    """Candidate edges ``keys..., src, dst, d2`` of points ``keys..., point_id`` with finite coordinates."""
    dims = len(coords)
    placed = points.select(*keys, "point_id", F.array(*[F.col(c).cast("double") for c in coords]).alias("at"))
    places = reliable_checkpoint(placed.groupBy(*keys, "at").agg(F.min("point_id").alias("first"), F.count(F.lit(1)).alias("n")))
    repeated = placed.join(places.where("n > 1"), [*keys, "at"]).where("point_id <> first")
    repeated = repeated.select(*keys, F.col("first").alias("src"), F.col("point_id").alias("dst"), F.lit(0.0).alias("d2"))

    names = ", ".join(f"`{k}` {points.schema[k].dataType.simpleString()}" for k in keys)
    edge = f"{names}, src bigint, dst bigint, d2 double"
    cells = in_cells(places.select(*keys, F.col("first").alias("point_id"), "at"), keys, dims, cell_points)
    # Cells are small tables but much work, so their tasks must not be merged by size.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cells.repartition(tasks, *keys, "cell").groupBy(*keys, "cell").applyInPandas(lambda pdf: cell_parts(pdf, keys), f"{edge}, part bigint, at array<double>")
    rows = reliable_checkpoint(rows)
    inside = rows.where("part is null").select(*keys, "src", "dst", "d2")
    members = rows.where("part is not null").select(*keys, "part", F.col("src").alias("point_id"), "at", F.col("d2").alias("step2"))

    box = [F.array(*[bound(F.get("at", F.lit(i))) for i in range(dims)]).alias(name) for name, bound in (("low", F.min), ("high", F.max))]
    parts = reliable_checkpoint(members.groupBy(*keys, "part").agg(F.max("step2").alias("step2"), *box))
    ways = parts.groupBy(*keys).applyInPandas(lambda pdf: first_ways(pdf, keys), f"{names}, a bigint, b bigint")
    ways = ways.join(parts.select(*keys, F.col("part").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a")), [*keys, "a"])
    ways = ways.join(parts.select(*keys, F.col("part").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b")), [*keys, "b"])
    known = _meet(members, _both_sides(ways, keys), keys, tasks).applyInPandas(lambda pdf: short_way(pdf, keys), edge)

    near = parts.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInPandas(
        lambda boxes, steps: near_parts(boxes, steps, keys), f"{names}, a bigint, b bigint, reach2 double, low_a array<double>, high_a array<double>, low_b array<double>, high_b array<double>"
    )
    sides = _both_sides(reliable_checkpoint(near), keys, "reach2")
    outside = reduce(Column.__add__, [_outside(i) for i in range(dims)])
    close = _meet(members, sides, keys, tasks, outside <= F.col("reach2"))
    between = close.applyInPandas(lambda pdf: edges_between(pdf, keys), edge)
    return inside.union(reliable_checkpoint(between)).union(repeated)


def _both_sides(pairs: DataFrame, keys: Sequence[str], *more: str) -> DataFrame:
    """Each pair of parts as two rows: a part and the box of the other one."""
    side = lambda part, other: F.struct(F.col(part).alias("part"), F.col(f"low_{other}").alias("low"), F.col(f"high_{other}").alias("high"))
    return pairs.select(*keys, "a", "b", *more, F.inline(F.array(side("a", "b"), side("b", "a"))))


def _outside(i: int) -> Column:
    """Squared distance between a point and a box along one axis."""
    at, low, high = (F.get(c, F.lit(i)) for c in ("at", "low", "high"))
    gap = F.greatest(low - at, at - high, F.lit(0.0))
    return gap * gap


def _meet(members: DataFrame, sides: DataFrame, keys: Sequence[str], tasks: int, condition: Column | None = None):
    """The points of both parts of each pair, together."""
    joined = members.join(bounded_broadcast(sides), [*keys, "part"])
    joined = joined if condition is None else joined.where(condition)
    return joined.select(*keys, "a", "b", "part", "point_id", "at", "low", "high").repartition(tasks, *keys, "a", "b").groupBy(*keys, "a", "b")


def in_cells(points: DataFrame, keys: Sequence[str], dims: int, cell_points: int) -> DataFrame:
    """Adds ``cell`` to points with the array ``at``: every pass cuts all cells that are too large along their widest axis."""
    rows = points.withColumn("cell", F.lit(0).cast("long"))
    sizes = points.groupBy(*keys).agg(F.greatest(F.lit(float(cell_points)), F.count(F.lit(1)) / MAX_CELLS).alias("limit"))
    sizes = bounded_broadcast(reliable_checkpoint(sizes))
    fractions = [i / PARTS for i in range(1, PARTS)]
    for _ in range(PASSES):
        spread = F.array(*[F.struct(F.stddev_pop(F.get("at", F.lit(i))).alias("s"), F.lit(i).alias("axis")) for i in range(dims)])
        large = rows.groupBy(*keys, "cell").agg(F.count(F.lit(1)).alias("n"), F.array_max(spread)["axis"].alias("axis"))
        large = large.join(sizes, list(keys)).where("n > 2 * limit").select(*keys, "cell", "axis")
        large = reliable_checkpoint(large)
        if large.isEmpty():
            break
        value = F.get("at", F.col("axis"))
        rows = rows.join(bounded_broadcast(large), [*keys, "cell"], "left")
        cuts = rows.where("axis is not null").groupBy(*keys, "cell").agg(F.percentile_approx(value, fractions).alias("cuts"), F.min(value).alias("least"), F.avg(value).alias("middle"))
        # When most points share the lowest coordinate, the mean still parts them.
        cuts = cuts.select(*keys, "cell", F.when(F.array_max("cuts") > F.col("least"), F.col("cuts")).otherwise(F.array("middle")).alias("cuts"))
        rows = rows.join(bounded_broadcast(reliable_checkpoint(cuts)), [*keys, "cell"], "left")
        above = F.coalesce(F.size(F.filter("cuts", lambda c: c <= value)), F.lit(0))
        rows = reliable_checkpoint(rows.select(*points.columns, (F.col("cell") * PARTS + F.when(F.col("cuts").isNull(), 0).otherwise(above)).alias("cell")))
    return rows


def _keyed(rows: pd.DataFrame, source: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    for i, key in enumerate(keys):
        rows.insert(i, key, source[key].iloc[0])
    return rows


def cell_parts(cell: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    """The tree edges of one cell, then its points: ``part`` is the smallest id in their part, ``d2`` its longest step."""
    ids, at = cell["point_id"].to_numpy(), np.stack(cell["at"].to_numpy())
    src, dst, d2 = kernels.prim_mst(ids, at)
    order = np.lexsort((dst, src, d2))
    src, dst, d2 = src[order], dst[order], d2[order]
    cuts = int((d2[-MAX_CUTS:] > LONG_EDGE**2 * np.median(d2)).sum()) if len(d2) else 0
    members = np.sort(ids)
    part = kernels.cut_labels(members, src, dst, cuts + 1)[np.searchsorted(members, ids)]
    kept = len(d2) - cuts
    longest = pd.Series(d2[:kept]).groupby(part[np.argsort(ids)][np.searchsorted(members, src[:kept])]).max()
    edges = pd.DataFrame({"src": src, "dst": dst, "d2": d2, "part": None, "at": None})
    points = pd.DataFrame({"src": ids, "dst": ids, "d2": longest.reindex(part).fillna(0.0).to_numpy(), "part": part, "at": list(at)})
    return _keyed(pd.concat([edges, points], ignore_index=True) if len(edges) else points, cell, keys)


def first_ways(parts: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    """Pairs of parts that join all parts of a group: the spanning tree of their boxes' middles."""
    middles = (np.stack(parts["low"].to_numpy()) + np.stack(parts["high"].to_numpy())) / 2
    a, b, _ = kernels.prim_mst(parts["part"].to_numpy(), middles)
    return _keyed(pd.DataFrame({"a": a, "b": b}), parts, keys)


def _box_distance(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    gap = np.maximum(np.maximum(low - at, at - high), 0.0)
    return (gap * gap).sum(axis=-1)


def short_way(pair: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    """A short distance between two parts, tried among their points closest to the other's box."""
    sides = []
    for _, side in pair.groupby("part"):
        at = np.stack(side["at"].to_numpy())
        close = np.argsort(_box_distance(at, side["low"].iloc[0], side["high"].iloc[0]), kind="stable")[:NEAREST]
        sides.append(at[close])
    d2 = min(_box_distance(sides[0], at, at).min() for at in sides[1])
    return _keyed(pd.DataFrame({"src": [pair["a"].iloc[0]], "dst": [pair["b"].iloc[0]], "d2": [d2]}), pair, keys)


def near_parts(parts: pd.DataFrame, ways: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    """Pairs of parts whose boxes lie within the longest step of the known way between them (``reach2``).

    Ways are taken from the shortest on. When one joins two sets of parts, it is the longest step
    between any two parts of these sets.
    """
    parts = parts.sort_values("part", ignore_index=True)
    names, step = parts["part"].to_numpy(), parts["step2"].to_numpy()
    low, high = np.stack(parts["low"].to_numpy()), np.stack(parts["high"].to_numpy())
    a, b = (np.searchsorted(names, ways[c].to_numpy()) for c in ("src", "dst"))
    reach = np.maximum(ways["d2"].to_numpy(), np.maximum(step[a], step[b])) * _ROOM
    joined, sets = np.arange(len(names)), {k: np.array([k]) for k in range(len(names))}
    found = []
    for way in np.argsort(reach, kind="stable"):
        one, two = joined[a[way]], joined[b[way]]
        if len(sets[one]) < len(sets[two]):
            one, two = two, one
        large, small = sets[one], sets.pop(two)
        for k in small:
            gap = np.maximum(np.maximum(low[large] - high[k], low[k] - high[large]), 0.0)
            near = large[(gap * gap).sum(axis=1) <= reach[way]]
            found.append((np.minimum(near, k), np.maximum(near, k), np.full(len(near), reach[way])))
        joined[small], sets[one] = one, np.concatenate([large, small])
    p, q, reach2 = (np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    boxes = {"low_a": low[p], "high_a": high[p], "low_b": low[q], "high_b": high[q]}
    boxes = {name: pd.Series(list(bounds), dtype=object) for name, bounds in boxes.items()}
    return _keyed(pd.DataFrame({"a": names[p], "b": names[q], "reach2": reach2} | boxes), parts, keys)


def edges_between(pair: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    """Edges between two parts in the tree of the points that lie close to the other part."""
    ids, part = pair["point_id"].to_numpy(), pair["part"].to_numpy()
    empty = np.zeros(0, np.int64)
    src, dst, d2 = kernels.prim_mst(ids, np.stack(pair["at"].to_numpy())) if (part != part[0]).any() else (empty, empty, np.zeros(0))
    order = np.argsort(ids)
    side = lambda end: part[order][np.searchsorted(ids[order], end)]
    across = side(src) != side(dst)
    return _keyed(pd.DataFrame({"src": src[across], "dst": dst[across], "d2": d2[across]}), pair, keys)
