"""Merging centres by median linkage (the hierarchical half of the hybrid method).

Within each set of centres, while more than k remain, the pair with the
smallest (Euclidean distance, lower id, higher id) is merged: the lower id
moves to the unweighted midpoint and the higher id is dropped. Distances
are recomputed after every merge and may fall. Pairs are excluded by id
only, so coincident centres merge first.

Centre sets are model-sized. Each set is merged in one task of a grouped
``applyInPandas``, so many sets merge in parallel and no Spark job is
launched per merge step.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clumps.functions.distance import squared_distance
from clumps.operators import kernels
from clumps.operators.linkage import candidate_edges
from clumps.session import bounded_broadcast

_SET = "_set"


def _grouped(centers: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return centers, list(by)
    return centers.withColumn(_SET, F.lit(0)), [_SET]


def _key_schema(df: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def _run_merge(centers: DataFrame, k: int, by: Sequence[str], id_col: str, coords: Sequence[str], what: str) -> DataFrame:
    df, keys = _grouped(centers.select(*by, id_col, *coords), by)
    key_schema = _key_schema(df, keys)
    coord_list = list(coords)
    if what == "centers":
        schema = f"{key_schema}, `{id_col}` bigint, " + ", ".join(f"`{c}` double" for c in coords) + ", absorbed bigint"
    elif what == "merges":
        schema = f"{key_schema}, step int, kept bigint, absorbed bigint, distance double"
    else:
        schema = f"{key_schema}, `{id_col}` bigint, survivor bigint"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key_vals = {kk: pdf[kk].iloc[0] for kk in keys}
        ids, pts, absorbed, merges, mapping = kernels.merge_closest(
            pdf[id_col].to_numpy(), pdf[coord_list].to_numpy(dtype="float64"), k
        )
        if what == "centers":
            out = pd.DataFrame({id_col: ids})
            for j, c in enumerate(coord_list):
                out[c] = pts[:, j] if len(ids) else []
            out["absorbed"] = absorbed
        elif what == "merges":
            out = pd.DataFrame(merges, columns=["step", "kept", "absorbed", "distance"])
            out["step"] = out["step"].astype("int32")
        else:
            out = pd.DataFrame(mapping, columns=[id_col, "survivor"])
        for i, kk in enumerate(keys):
            out.insert(i, kk, key_vals[kk])
        return out

    out = df.groupBy(*keys).applyInPandas(run, schema=schema)
    return out.drop(_SET) if not by else out


def merge_centers(centers: DataFrame, k: int, by: Sequence[str] = (), id_col: str = "center_id", coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """Surviving centres per set: ``by..., id, coords..., absorbed``."""
    return _run_merge(centers, k, by, id_col, coords, "centers")


def merge_history(centers: DataFrame, k: int, by: Sequence[str] = (), id_col: str = "center_id", coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """Ordered merges per set: ``by..., step, kept, absorbed, distance``."""
    return _run_merge(centers, k, by, id_col, coords, "merges")


def survivors(centers: DataFrame, k: int, by: Sequence[str] = (), id_col: str = "center_id", coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """Map of every original centre id to the id that survives merging: ``by..., id, survivor``."""
    return _run_merge(centers, k, by, id_col, coords, "map")


def relabel(labelled: DataFrame, mapping: DataFrame, label: str = "center_id", out: str = "cluster", by: Sequence[str] = ()) -> DataFrame:
    """Rewrites each label to the centre that absorbed it (a bounded broadcast join)."""
    m = mapping.select(*by, F.col(mapping.columns[len(by)]).alias(label), F.col("survivor").alias(out))
    return labelled.join(bounded_broadcast(m), [*by, label], "left")


def pairwise_distances(centers: DataFrame, by: Sequence[str] = (), id_col: str = "center_id", coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """Every pair of centres with left < right by id, with their Euclidean distance."""
    left = centers.select(*by, F.col(id_col).alias("left"), *[F.col(c).alias(f"_l_{c}") for c in coords])
    right = centers.select(*by, F.col(id_col).alias("right"), *[F.col(c).alias(f"_r_{c}") for c in coords])
    if by:
        pairs = left.join(bounded_broadcast(right), list(by))
    else:
        pairs = left.crossJoin(bounded_broadcast(right))
    pairs = pairs.filter(F.col("left") < F.col("right"))
    d2 = squared_distance([F.col(f"_l_{c}") for c in coords], [F.col(f"_r_{c}") for c in coords])
    return pairs.select(*by, "left", "right", F.sqrt(d2).alias("distance"))


def closest_pair(centers: DataFrame, by: Sequence[str] = (), id_col: str = "center_id", coords: Sequence[str] = ("x", "y")) -> DataFrame:
    """Per set, the pair with the smallest (distance, left, right).

    The closest pair is an edge of the set's minimum spanning tree, whose candidates
    are found without building all pairs.
    """
    points = centers.select(*by, F.col(id_col).cast("bigint").alias("point_id"), *coords)
    best = F.min(F.struct(F.sqrt("d2").alias("distance"), "src", "dst"))
    return candidate_edges(points, coords, by).groupBy(*by).agg(best.alias("_p")).where("_p is not null").select(
        *by, F.col("_p.src").alias("left"), F.col("_p.dst").alias("right"), F.col("_p.distance").alias("distance")
    )
