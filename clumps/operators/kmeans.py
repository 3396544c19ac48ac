"""Lloyd's k-means with a reproducible start, plus MLlib's own initialisations.

Deterministic fits start from the k points with the smallest sampling
hash (ties by id). Each round gives every point its nearest centre (ties:
smallest centre id) and moves every centre to the mean of its members,
rounded to 9 decimals; a centre with no members stays. A fit stops after
the first round in which no centre moves more than ``tol`` (``tol=0``:
when no centre changes), or after ``max_iter`` rounds.

Execution: the points are packed and cached once; the model (k centres per fit) is
small and lives on the driver between rounds, exactly as MLlib keeps it.
Each round is one Spark job whose tasks return per-centre partial
sums. While these are few, the driver combines them and the job needs no shuffle. Several fits
(one per data set, or one per k of a sweep) advance in the same job; a
converged fit drops out of later rounds.

Once centres move little, few points can still change theirs. All others are added up once,
and one task per fit makes many rounds with the few, until a centre has moved too far.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from clumps.operators import chunks
from clumps.operators.assign import assign_nearest, model_rows
from clumps.operators.sample import smallest_hash
from clumps.session import bounded_broadcast, collect_bounded, persist, reliable_checkpoint

ROUND_DIGITS = 9
MODEL_LIMIT = 200_000
# Most rows of partial sums that are sent to the driver without adding them up first.
PARTIAL_LIMIT = 20_000
# Most points of a group whose rounds are all made by one task; larger groups are spread over the cluster.
TASK_POINTS = 2_000_000
# How far centres may move while one task makes the rounds, in steps of the last round.
STEPS_AHEAD = 32


Model = dict  # fit key (tuple) -> list of (center_id, [coords])


def hash_start(points: DataFrame, k: int, seed: int = 1, by: Sequence[str] = (), keys: Sequence[str] = ("point_id",), coords: Sequence[str] = ("x", "y")) -> Model:
    """The k points per fit with the smallest hash, as centres 0..k-1."""
    picks = collect_bounded(smallest_hash(points.select(*by, *keys, *coords), k, seed, keys, by), MODEL_LIMIT, "the start")
    model: Model = {}
    for r in sorted(picks, key=lambda r: (tuple(r[b] for b in by), r["pick"])):
        key = tuple(r[b] for b in by)
        model.setdefault(key, []).append((int(r["pick"]), [float(r[c]) for c in coords]))
    return model


def _model_frame(spark, model: Model, by: Sequence[str], by_types: dict, coords: Sequence[str]) -> DataFrame:
    rows = []
    for key, centres in model.items():
        for cid, pt in centres:
            rows.append((*key, cid, *pt))
    fields = [f"`{b}` {by_types[b]}" for b in by] + ["center_id bigint"] + [f"`{c}` double" for c in coords]
    return spark.createDataFrame(rows, ", ".join(fields))


def packed_points(points: DataFrame, by: Sequence[str], coords: Sequence[str]) -> DataFrame:
    """The points as chunks that lie close together, for many rounds of ``centre_sums``."""
    by, coords = list(by), list(coords)
    fields = "".join(f"`{b}` {points.schema[b].dataType.simpleString()}, " for b in by)
    schema = f"{fields}n bigint, low array<double>, high array<double>, sums array<bigint>, data binary"
    return points.select(*by, *coords).mapInPandas(lambda batches: chunks.pack(batches, by, coords), schema)


def centre_sums(packed: DataFrame, arrays: dict, by: Sequence[str], dims: int, partitions: int | None = None) -> DataFrame:
    """Per fit and nearest centre the member count and exact coordinate sums: ``by..., center_id, n, sums``.

    There is one row per partition, fit and centre. If these could be more than ``PARTIAL_LIMIT`` for the known number of
    ``partitions``, they are added up on the cluster first.
    """
    by = list(by)
    fields = "".join(f"`{b}` {packed.schema[b].dataType.simpleString() if b in packed.columns else 'int'}, " for b in by)
    schema = f"{fields}center_id bigint, n bigint, sums array<bigint>"
    sums = packed.mapInPandas(lambda batches: chunks.nearest_sums(batches, arrays, by, dims), schema)
    if partitions is not None and partitions * sum(len(ids) for ids, _ in arrays.values()) <= PARTIAL_LIMIT:
        return sums
    return sums.repartition(*by, "center_id").mapInPandas(lambda batches: chunks.add_up(batches, by), schema)


def lloyd(
    points: DataFrame,
    start: Model,
    max_iter: int = 20,
    tol: float = 1e-4,
    by: Sequence[str] = (),
    coords: Sequence[str] = ("x", "y"),
) -> Model:
    """Runs Lloyd rounds for every fit in ``start`` and returns the final centres.

    The points are packed once into chunks that lie close together (``clumps.operators.chunks``). In each
    round most chunks rule out most centres by their bounds, and tasks return exact coordinate sums, so
    the centres are the same for any partitioning.

    When the points lack the ``by`` columns (the integer k of a sweep), every fit uses all points,
    which are read once per round for all fits together.
    """
    if sum(len(v) for v in start.values()) > MODEL_LIMIT:
        raise ValueError("too many centres to keep the model on the driver")
    own, dims = [b for b in by if b in points.columns], len(coords)
    cached = persist(packed_points(points, own, coords))
    ids = {key: np.array(sorted(cid for cid, _ in centres), np.int64) for key, centres in start.items()}
    model = {key: np.array([pt for _, pt in sorted(centres, key=lambda r: r[0])], np.float64) for key, centres in start.items()}
    left = dict.fromkeys(model if max_iter > 0 else (), max_iter)  # rounds that each unfinished fit may still make
    most = 2 * TASK_POINTS // dims
    try:
        partitions = cached.select(F.spark_partition_id()).distinct().count()
        sizes = {tuple(r[b] for b in own): r["n"] for r in cached.groupBy(*own).agg(F.sum("n").alias("n")).collect()}
        reach = {key: np.full(len(model[key]), np.inf) for key in left if (sizes.get(key if own else ()) or 0) <= most}
        calm = dict.fromkeys(left, np.inf)  # typical reach at which few enough points are expected to change
        while left:
            if reach:
                made, waiting = _rounds_ahead(cached, {key: (model[key], r, left[key]) for key, r in reach.items()}, by, dims, tol, most)
                for key, (centres, rounds, done) in made.items():
                    model[key], left[key] = centres, 0 if done else left[key] - rounds
                for key, n in waiting.items():
                    calm[key] = np.median(reach[key]) * most / n
                left = {key: n for key, n in left.items() if n > 0}
            totals: dict = {}
            for r in centre_sums(cached, {key: (ids[key], model[key]) for key in left}, by, dims, partitions).collect() if left else ():
                total = totals.setdefault((tuple(r[b] for b in by), r["center_id"]), [0, np.zeros(len(r["sums"]), object)])
                total[0] += r["n"]
                total[1] += np.array(r["sums"], object)
            reach = {}
            for key in list(left):
                after = model[key].copy()
                for place, cid in enumerate(ids[key].tolist()):
                    n, sums = totals.get((key, cid), (0, None))
                    if n:
                        after[place] = [round(v, ROUND_DIGITS) for v in chunks.mean(sums.reshape(dims, -1), n)]
                steps, moved = chunks.distances(after - model[key]), ((after - model[key]) ** 2).sum(axis=1).max()
                model[key], left[key] = after, left[key] - 1
                if moved <= tol * tol or not left[key]:
                    del left[key]
                    continue
                ahead = _reach(after, steps)
                # Tasks should make several rounds, since they cost about two.
                if (ahead >= 4 * steps).all() and np.median(ahead) <= calm[key]:
                    reach[key] = ahead
    finally:
        cached.unpersist()
    return {key: list(zip(ids[key].tolist(), centres.tolist())) for key, centres in model.items()}


def _reach(centres: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How far each centre may move in the next rounds: some steps like its last one, but never half the way to another centre."""
    nearest = np.empty(len(centres))
    for place, centre in enumerate(centres):
        apart = chunks.distances(centres - centre)
        apart[place] = np.inf
        nearest[place] = apart.min()
    return np.minimum(STEPS_AHEAD * steps + 2 * np.median(steps), nearest / 2)


def _rounds_ahead(cached: DataFrame, fits: dict, by: Sequence[str], dims: int, tol: float, most: int) -> tuple[dict, dict]:
    """Many rounds of each fit by one task, with the points that may change their centre.

    ``fits`` maps a key to its centres, how far each may move and how many rounds are left. Returns
    the new centres, rounds and convergence of each fit, and the number of such points for fits that have more than ``most``.
    """
    by, models = list(by), {key: (centres, reach) for key, (centres, reach, _) in fits.items()}
    fields = "".join(f"`{b}` {cached.schema[b].dataType.simpleString() if b in cached.columns else 'int'}, " for b in by)
    parted = lambda models: cached.mapInPandas(lambda batches: chunks.part_lasting(batches, models, by, dims), f"{fields}place int, n bigint, sums array<bigint>, data binary")
    counted = parted(models).where("place < 0").groupBy(*by).agg(F.sum("n").alias("n")).collect()
    waiting = {tuple(r[b] for b in by): r["n"] for r in counted if r["n"] and r["n"] > most}
    models = {key: model for key, model in models.items() if key not in waiting}
    if not models:
        return {}, waiting

    def advance(rows: pd.DataFrame) -> pd.DataFrame:
        key = tuple(rows[b].iloc[0] for b in by)
        centres, reach, left = fits[key]
        counts, sums = np.zeros(len(centres), np.int64), np.zeros((len(centres), dims, len(chunks.UNITS)), np.int64)
        for place, n, total in rows.loc[rows["place"] >= 0, ["place", "n", "sums"]].itertuples(index=False):
            counts[place] += n
            sums[place] += total.reshape(dims, -1)
        x = np.frombuffer(b"".join(rows.loc[rows["place"] < 0, "data"]), np.float64).reshape(-1, dims)
        centres, rounds, done = chunks.lloyd_rounds(x, centres, left, tol, ROUND_DIGITS, counts, chunks.carried(sums), reach)
        return pd.DataFrame([(*key, centres.ravel(), rounds, done)], columns=[*by, "centres", "rounds", "done"])

    rows = parted(models)
    # Few rows but much work, so tasks must not be merged by size.
    rows = rows.repartition(min(4 * len(models), 1024), *by) if by else rows
    made = rows.groupBy(*by).applyInPandas(advance, f"{fields}centres array<double>, rounds int, done boolean").collect()
    return {tuple(r[b] for b in by): (np.array(r["centres"]).reshape(-1, dims), r["rounds"], r["done"]) for r in made}, waiting


def model_frame(spark, model: Model, by: Sequence[str] = (), by_types: dict | None = None, coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """A fitted model as a DataFrame ``by..., center_id, coords...``."""
    return _model_frame(spark, model, by, by_types or {}, coords)


def single_model(model: Model) -> list[tuple[int, list[float]]]:
    """The centres of a model that has exactly one fit."""
    if len(model) != 1:
        raise ValueError("expected a single fit")
    return next(iter(model.values()))


def fit_kmeans(
    points: DataFrame,
    k: int,
    max_iter: int = 20,
    tol: float = 1e-4,
    seed: int = 1,
    by: Sequence[str] = (),
    coords: Sequence[str] = ("x", "y"),
    keys: Sequence[str] = ("point_id",),
) -> Model:
    """Deterministic k-means: hash start, then Lloyd rounds."""
    start = hash_start(points, k, seed, by, keys, coords)
    return lloyd(points, start, max_iter, tol, by, coords)


def fit_kmeans_groups(
    points: DataFrame,
    k: int,
    by: Sequence[str],
    max_iter: int = 20,
    tol: float = 1e-4,
    seed: int = 1,
    coords: Sequence[str] = ("x", "y"),
    keys: Sequence[str] = ("point_id",),
) -> DataFrame:
    """A deterministic k-means per group, for any number of groups: ``by..., center_id, coords...``.

    Groups of up to ``TASK_POINTS`` points are fitted side by side, each by one task. The points of larger groups stay spread
    over the cluster, which makes each round for all these groups together. Their models are kept on
    the driver between rounds, or in checkpointed tables if they have more than ``MODEL_LIMIT`` centres.
    """
    picks = smallest_hash(points.select(*by, *keys, *coords), k, seed, keys, by)
    start = reliable_checkpoint(picks.select(*by, F.col("pick").alias("center_id"), *[F.col(c).cast("double").alias(c) for c in coords]))
    sizes = reliable_checkpoint(points.groupBy(*by).agg((F.count(F.lit(1)) > TASK_POINTS).alias("_large")))
    groups, large = sizes.agg(F.count(F.lit(1)), F.count_if("_large")).first()
    if not large:
        return _fit_in_tasks(points, start, max_iter, tol, by, coords, groups)
    of_size = lambda rows, kind: rows.join(bounded_broadcast(sizes.where(kind).select(*by)), list(by), "left_semi")
    spread = _fit_spread(of_size(points, "_large"), of_size(start, "_large"), max_iter, tol, by, coords)
    if large == groups:
        return spread
    return _fit_in_tasks(of_size(points, "not _large"), of_size(start, "not _large"), max_iter, tol, by, coords, groups - large).unionByName(spread)


def _fit_in_tasks(points: DataFrame, start: DataFrame, max_iter: int, tol: float, by: Sequence[str], coords: Sequence[str], groups: int) -> DataFrame:
    """Each group's fit by one task: ``by..., center_id, coords...``."""
    names = list(coords)

    def fit(rows: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
        centres = centres.sort_values("center_id")
        if len(rows) and len(centres):
            centres[names] = chunks.lloyd_rounds(rows[names].to_numpy(np.float64), centres[names].to_numpy(np.float64), max_iter, tol, ROUND_DIGITS)[0]
        return centres

    # Groups are small tables but much work, so their tasks must not be merged by size.
    tasks = min(4 * groups, 1024) or 1
    # New names keep apart the columns of two tables that come from the same points.
    renamed = [rows.select(*[F.col(c).alias(c) for c in columns]) for rows, columns in ((points, [*by, *coords]), (start, start.columns))]
    dealt = [rows.repartition(tasks, *by).groupBy(*by) for rows in renamed]
    return reliable_checkpoint(dealt[0].cogroup(dealt[1]).applyInPandas(fit, start.schema))


def _fit_spread(points: DataFrame, start: DataFrame, max_iter: int, tol: float, by: Sequence[str], coords: Sequence[str]) -> DataFrame:
    """The fits of groups whose points are spread over the cluster: ``by..., center_id, coords...``."""
    if start.count() > MODEL_LIMIT:
        return _lloyd_tables(points, start, max_iter, tol, by, coords)
    model: Model = {}
    for r in start.orderBy(*by, "center_id").collect():
        model.setdefault(tuple(r[b] for b in by), []).append((r["center_id"], [r[c] for c in coords]))
    types = {b: points.schema[b].dataType.simpleString() for b in by}
    return model_frame(points.sparkSession, lloyd(points, model, max_iter, tol, by, coords), by, types, coords)


def _lloyd_tables(points: DataFrame, start: DataFrame, max_iter: int, tol: float, by: Sequence[str], coords: Sequence[str]) -> DataFrame:
    """Lloyd rounds in which the model is a table; groups that have converged drop out."""
    cached = persist(points.select(*by, *coords))
    model = start.withColumn("_moving", F.lit(True))
    for _ in range(max_iter):
        moving = model.where("_moving")
        if moving.isEmpty():
            break
        near = assign_nearest(cached, moving.drop("_moving"), coords, by=by).where("center_id is not null")
        means = near.groupBy(*by, "center_id").agg(*[F.round(F.avg(c), ROUND_DIGITS).alias(f"_new_{c}") for c in coords])
        places = {c: F.coalesce(f"_new_{c}", c) for c in coords}
        moved = sum(((places[c] - F.col(c)) ** 2 for c in coords), F.lit(0.0))
        after = moving.join(means, [*by, "center_id"], "left").select(*by, "center_id", *[p.alias(c) for c, p in places.items()], moved.alias("_d2"))
        farthest = F.max("_d2").over(Window.partitionBy(*by))
        after = after.withColumn("_moving", farthest > float(tol) ** 2).drop("_d2")
        model = reliable_checkpoint(model.where("not _moving").union(after))
    cached.unpersist()
    return model.drop("_moving")


def mllib_kmeans(
    points: DataFrame,
    k: int,
    init_mode: str = "k-means||",
    max_iter: int = 20,
    tol: float = 1e-4,
    seed: int = 1,
    coords: Sequence[str] = ("x", "y"),
) -> list[tuple[int, list[float]]]:
    """Fit with Spark MLlib's k-means (its random or parallel k-means++ start).

    Returns the centres numbered from 0 in the order MLlib gives them;
    MLlib may return fewer than k centres on data with few distinct points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec = points.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in coords])).alias("features"))
    est = KMeans(k=k, initMode=init_mode, maxIter=max_iter, tol=tol, seed=seed, featuresCol="features")
    fitted = est.fit(vec)
    return [(i, [float(v) for v in c]) for i, c in enumerate(fitted.clusterCenters())]


def mllib_parallel_seeding(points: DataFrame, k: int, seed: int = 1, coords: Sequence[str] = ("x", "y")) -> list[tuple[int, list[float]]]:
    """The scalable k-means++ (k-means||) starting centres, before any Lloyd round.

    MLlib runs its initialisation and then ``maxIter`` Lloyd rounds; with
    ``maxIter=0`` the model holds the initial centres themselves.
    """
    return mllib_kmeans(points, k, "k-means||", max_iter=0, tol=0.0, seed=seed, coords=coords)


def centres_table(spark, centres: Sequence[tuple[int, Sequence[float]]], coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """A list of (id, coordinates) as a DataFrame ``center_id, coords...``."""
    schema = "center_id bigint, " + ", ".join(f"`{c}` double" for c in coords)
    return spark.createDataFrame([Row(int(i), *[float(v) for v in pt]) for i, pt in centres], schema)


__all__ = [
    "fit_kmeans",
    "fit_kmeans_groups",
    "lloyd",
    "hash_start",
    "mllib_kmeans",
    "mllib_parallel_seeding",
    "centres_table",
    "model_frame",
    "single_model",
    "model_rows",
]
