"""Nearest-centre assignment (k-means ``predict`` and CURE's labelling step).

A point takes the model row with the smallest squared distance; ties go
to the smallest label. There is no distance cap: far points get a real
label. Physical plans, chosen by model size:

* ``literal`` (one small model, labelled once): the model is collected to
  the driver under a size check and becomes ``least(struct(d2_0, id_0),
  struct(d2_1, id_1), ...)`` over literals. A single map over the points: no
  shuffle, no Python, inside whole-stage codegen.
* ``wide`` (iterative fits, or one model per data set / per fit): every
  model becomes one row whose columns hold its centres, broadcast and joined
  to the points on the model key (or cross-joined when there is one model).
  The generated code depends only on the number of centres, not on their
  values, so a fit that runs hundreds of rounds compiles it once.
* ``numpy`` (one large model, e.g. many centres in 64 dimensions): Arrow
  batches of points go through a vectorised NumPy kernel in
  ``mapInPandas``; distances are still summed dimension by dimension.
* ``array`` (many large models): model rows folded into one array per key
  and searched with ``array_min(transform(...))``. More keyed model rows than the
  driver should hold never leave the cluster and are joined in this form.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clumps.functions.distance import squared_distance, squared_distance_to_literal
from clumps.session import bounded_broadcast, broadcast_rows, collect_bounded

# Largest model (rows x dimensions) turned into literal or wide expressions.
EXPRESSION_MODEL_LIMIT = 1024
# Largest model collected to the driver.
MODEL_ROW_LIMIT = 100_000
# Distances that a task holds at a time.
HELD_DISTANCES = 1 << 20

DriverModel = dict  # model key (tuple) -> list of (id, [coords])


def nearest_literal(coords: Sequence[str], model: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """``struct(d2, id)`` of the nearest model row, as a codegen-friendly expression."""
    if not model:
        raise ValueError("the model has no rows")
    candidates = [
        F.struct(squared_distance_to_literal(coords, pt).alias("d2"), F.lit(int(i)).cast("bigint").alias("id"))
        for i, pt in sorted(model, key=lambda r: r[0])
    ]
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)


def nearest_wide(coords: Sequence[str], width: int) -> Column:
    """``struct(d2, id)`` of the nearest centre held in columns ``_m{j}_id, _m{j}_{c}``."""
    candidates = []
    for j in range(width):
        d2 = squared_distance([F.col(c) for c in coords], [F.col(f"_m{j}_{c}") for c in coords])
        cid = F.col(f"_m{j}_id")
        candidates.append(F.when(cid.isNotNull(), F.struct(d2.alias("d2"), cid.alias("id"))))
    return candidates[0] if width == 1 else F.least(*candidates)


def nearest_in_array(coords: Sequence[str], model_col: str = "_model") -> Column:
    """``struct(d2, id)`` of the nearest element of an array of ``struct(id, c0, c1, ...)``."""

    def score(m: Column) -> Column:
        d2 = squared_distance([F.col(c) for c in coords], [m.getField(c) for c in coords])
        return F.struct(d2.alias("d2"), m.getField("id").alias("id"))

    return F.array_min(F.transform(F.col(model_col), score))


def model_rows(model: DataFrame, id_col: str, coords: Sequence[str]) -> list[tuple[int, list[float]]]:
    """Collect a model table (bounded) as (id, coordinates) pairs."""
    rows = collect_bounded(model.select(id_col, *coords), MODEL_ROW_LIMIT, "model")
    return [(int(r[0]), [float(v) for v in r[1:]]) for r in rows]


def driver_model(model: DataFrame, id_col: str, coords: Sequence[str], by: Sequence[str] = ()) -> DriverModel:
    """Collect a (bounded) model table, grouped by its key columns."""
    rows = collect_bounded(model.select(*by, id_col, *coords), MODEL_ROW_LIMIT, "model")
    out: DriverModel = {}
    for r in rows:
        key = tuple(r[b] for b in by)
        out.setdefault(key, []).append((int(r[id_col]), [float(r[c]) for c in coords]))
    return out


def wide_model_frame(spark, model: DriverModel, by: Sequence[str], by_types: dict, coords: Sequence[str]) -> tuple[DataFrame, int]:
    """One row per model key with its centres in columns; returns the frame and its width."""
    width = max((len(v) for v in model.values()), default=0)
    fields = [f"`{b}` {by_types[b]}" for b in by]
    for j in range(width):
        fields.append(f"_m{j}_id bigint")
        fields += [f"`_m{j}_{c}` double" for c in coords]
    rows = []
    for key, centres in model.items():
        row = list(key)
        ordered = sorted(centres, key=lambda r: r[0])
        for j in range(width):
            if j < len(ordered):
                cid, pt = ordered[j]
                row += [int(cid), *[float(v) for v in pt]]
            else:
                row += [None] * (1 + len(coords))
        rows.append(tuple(row))
    return spark.createDataFrame(rows, ", ".join(fields)), width


def _finish(joined: DataFrame, keep: list[str], best: Column, out_id: str, out_d2: str) -> DataFrame:
    return joined.withColumn("_best", best).select(*keep, F.col("_best.id").alias(out_id), F.col("_best.d2").alias(out_d2))


def _numpy_assign(points: DataFrame, model: list, coords: Sequence[str], keep: list[str], out_id: str, out_d2: str) -> DataFrame:
    ordered = sorted(model, key=lambda r: r[0])
    ids = np.array([int(i) for i, _ in ordered], dtype=np.int64)
    centres = np.array([pt for _, pt in ordered], dtype=np.float64)
    coord_list = list(coords)
    schema_fields = [points.schema[c] for c in keep]
    from pyspark.sql.types import DoubleType, LongType, StructField, StructType

    schema = StructType(schema_fields + [StructField(out_id, LongType()), StructField(out_d2, DoubleType())])

    def run(batches):
        for pdf in batches:
            x = pdf[coord_list].to_numpy(dtype=np.float64)
            pick, best = np.zeros(len(x), dtype=np.int64), np.zeros(len(x))
            step = max(1, HELD_DISTANCES // len(ids))
            for start in range(0, len(x), step):
                part = slice(start, start + step)
                d2 = np.zeros((len(x[part]), len(ids)))
                for j in range(x.shape[1]):
                    d2 += (x[part, j : j + 1] - centres[None, :, j]) ** 2
                pick[part] = np.argmin(d2, axis=1)
                best[part] = d2.min(axis=1)
            out = pdf[keep].copy()
            out[out_id] = ids[pick]
            out[out_d2] = best
            yield out

    return points.select(*keep).mapInPandas(run, schema)


def assign_with_model(
    points: DataFrame,
    model: DriverModel,
    coords: Sequence[str] = ("x", "y"),
    out_id: str = "center_id",
    by: Sequence[str] = (),
    out_d2: str = "d2",
    plan: str = "auto",
) -> DataFrame:
    """Nearest-centre assignment against a model held on the driver."""
    keep = [c for c in points.columns if c not in (out_id, out_d2)]
    if not model or not any(model.values()):
        raise ValueError("cannot assign points to an empty model")
    width = max(len(v) for v in model.values())
    size = width * len(coords)
    if plan == "auto":
        if not by and size <= EXPRESSION_MODEL_LIMIT:
            plan = "literal"
        elif size <= EXPRESSION_MODEL_LIMIT:
            plan = "wide"
        else:
            plan = "numpy" if not by else "array"
    if plan == "literal":
        if by:
            raise ValueError("the literal plan serves a single model")
        return _finish(points, keep, nearest_literal(coords, next(iter(model.values()))), out_id, out_d2)
    if plan == "numpy":
        if by:
            raise ValueError("the numpy plan serves a single model")
        return _numpy_assign(points, next(iter(model.values())), coords, keep, out_id, out_d2)
    spark = points.sparkSession
    by_types = {b: points.schema[b].dataType.simpleString() for b in by}
    if plan == "wide":
        wide, width = wide_model_frame(spark, model, by, by_types, coords)
        if by:
            row_bytes = 16 * (len(by) + width * (len(coords) + 1))
            joined = points.join(broadcast_rows(wide, len(model), row_bytes), list(by), "left")
        else:
            joined = points.crossJoin(F.broadcast(wide))
        return _finish(joined, keep, nearest_wide(coords, width), out_id, out_d2)
    if plan == "array":
        rows = [(*key, int(i), *pt) for key, centres in model.items() for i, pt in centres]
        fields = [f"`{b}` {by_types[b]}" for b in by] + ["id bigint"] + [f"`{c}` double" for c in coords]
        mdf = spark.createDataFrame(rows, ", ".join(fields))
        return _assign_array(points, mdf, coords, "id", out_id, by, out_d2, keep, known_rows=len(rows))
    raise ValueError(f"unknown plan {plan!r}")


def _assign_array(points, model, coords, id_col, out_id, by, out_d2, keep, known_rows: int | None = None) -> DataFrame:
    folded = model.groupBy(*by).agg(
        F.collect_list(F.struct(F.col(id_col).cast("bigint").alias("id"), *[F.col(c) for c in coords])).alias("_model")
    )
    if by:
        side = bounded_broadcast(folded) if known_rows is None else broadcast_rows(folded, known_rows, 16 * (len(coords) + 2))
        joined = points.join(side, list(by), "left")
    else:
        joined = points.crossJoin(F.broadcast(folded))
    return _finish(joined, keep, nearest_in_array(coords, "_model"), out_id, out_d2)


def assign_nearest(
    points: DataFrame,
    model: DataFrame,
    coords: Sequence[str] = ("x", "y"),
    id_col: str = "center_id",
    out_id: str | None = None,
    by: Sequence[str] = (),
    out_d2: str = "d2",
    plan: str = "auto",
) -> DataFrame:
    """Adds the nearest model id (``out_id``) and its squared distance (``out_d2``).

    ``by`` names key columns shared by points and model; each point is then
    matched only against the model rows with the same key (a point whose key
    has no model gets nulls).
    """
    out_id = out_id or id_col
    if by and model.select(id_col).limit(MODEL_ROW_LIMIT + 1).count() > MODEL_ROW_LIMIT:
        keep = [c for c in points.columns if c not in (out_id, out_d2)]
        return _assign_array(points, model, coords, id_col, out_id, by, out_d2, keep)
    collected = driver_model(model, id_col, coords, by)
    if not collected:
        if by:
            keep = [c for c in points.columns if c not in (out_id, out_d2)]
            return points.select(*keep, F.lit(None).cast("bigint").alias(out_id), F.lit(None).cast("double").alias(out_d2))
        raise ValueError("cannot assign points to an empty model")
    return assign_with_model(points, collected, coords, out_id, by, out_d2, plan)


def all_distances(points: DataFrame, centers: DataFrame, coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """Every (point, centre) pair with d2 and distance; the centre side is bounded and broadcast."""
    c = centers.select(F.col("center_id"), *[F.col(n).alias(f"_c_{n}") for n in coords])
    pairs = points.select("point_id", *coords).crossJoin(bounded_broadcast(c))
    d2 = squared_distance([F.col(n) for n in coords], [F.col(f"_c_{n}") for n in coords])
    return pairs.select("point_id", "center_id", d2.alias("d2")).withColumn("distance", F.sqrt("d2"))
