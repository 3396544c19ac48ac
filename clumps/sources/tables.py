"""Typed inputs: the point table, centre sets, cluster tags and derived point views.

Every loader takes the folder that holds the Parquet tables, so the same
code runs against any copy of the data. Filters are written so that the
Parquet scan receives them (``PushedFilters``) and only the needed columns
are read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

XY = ("x", "y")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def usable(points: DataFrame, coords: Sequence[str] = XY) -> Column:
    """Predicate: every coordinate is a finite double."""
    pred = None
    for c in coords:
        p = is_finite(F.col(c))
        pred = p if pred is None else pred & p
    return pred


def usable_points(xy_points: DataFrame, columns: Sequence[str] = ("dataset", "captured_at")) -> DataFrame:
    """Rows of the point table with finite x and y, one per point_id.

    Rows sharing a point_id are identical copies, so a whole-row distinct
    (a hash aggregate, partially applied before the shuffle) keeps one of
    each without carrying string columns through a sort-based aggregate.
    """
    keep = ["point_id", *columns, "x", "y"]
    return xy_points.select(*keep).filter(usable(xy_points)).distinct()


def load_usable_points(spark: SparkSession, folder: str, columns: Sequence[str] = ("dataset",)) -> DataFrame:
    """Usable points of ``<folder>/xy_points.parquet``."""
    return usable_points(read_table(spark, folder, "xy_points"), columns)


def usable_centers(center_sets: DataFrame, set_name: str | None = None) -> DataFrame:
    """Centres with finite coordinates, one per (set_name, center_id)."""
    df = center_sets
    if set_name is not None:
        df = df.filter(F.col("set_name") == F.lit(set_name))
    return (
        df.select("set_name", "center_id", "x", "y")
        .filter(usable(df))
        .dropDuplicates(["set_name", "center_id"])
    )


def load_center_set(spark: SparkSession, folder: str, set_name: str) -> DataFrame:
    """One named centre set as ``center_id, x, y``."""
    cs = usable_centers(read_table(spark, folder, "center_sets"), set_name)
    return cs.select("center_id", "x", "y")


def current_tags(point_tags: DataFrame, tagger: str | None = None) -> DataFrame:
    """Current tag per (point_id, tagger): the event with the greatest tagged_at.

    Repeated events are copies, so the struct maximum picks one of them. A
    null cluster (untagged) is kept as null. ``events`` counts the distinct
    tagged_at values seen for the pair.
    """
    df = point_tags
    if tagger is not None:
        df = df.filter(F.col("tagger") == F.lit(tagger))
    latest = F.max(F.struct("tagged_at", "cluster"))
    return df.groupBy("point_id", "tagger").agg(
        latest.getField("cluster").alias("cluster"),
        latest.getField("tagged_at").alias("tagged_at"),
        F.count_distinct("tagged_at").alias("events"),
    )


def labelled_by_tagger(spark: SparkSession, folder: str, tagger: str, point_columns: Sequence[str] = ()) -> DataFrame:
    """Usable points with a non-null current tag of one tagger: point_id, x, y, cluster."""
    pts = load_usable_points(spark, folder, point_columns)
    tags = current_tags(read_table(spark, folder, "point_tags"), tagger).filter(F.col("cluster").isNotNull())
    return pts.join(tags.select("point_id", "cluster"), "point_id")


def planted_points(orders: DataFrame) -> DataFrame:
    """Five separated blobs derived from orders, with their known group ``g``."""
    g = F.col("o_orderkey") % 5
    x = F.lit(20) * g + (F.col("o_custkey") % 97) / F.lit(16)
    y = F.lit(15) * ((g * g) % 5) + (F.col("o_orderkey") % 89) / F.lit(16)
    pts = orders.select(
        F.col("o_orderkey").alias("point_id"),
        x.cast("double").alias("x"),
        y.cast("double").alias("y"),
        g.alias("g"),
    )
    # An order without a customer key has no x: it is not a usable point.
    return pts.filter(usable(pts))


def price_date_points(orders: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Orders placed by price and date: x = price/10000, y = days since 1995-01-01 / 50."""
    days = F.datediff(F.to_date(F.col("o_orderdate")), F.lit("1995-01-01").cast("date"))
    return orders.filter(F.col("o_totalprice").isNotNull() & F.col("o_orderdate").isNotNull()).select(
        F.col("o_orderkey").alias("point_id"),
        *extra,
        (F.col("o_totalprice") / F.lit(10000.0)).alias("x"),
        (days / F.lit(50.0)).alias("y"),
    )


def vector_points(embeddings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Embeddings as points with one double column per dimension.

    Rows whose embedding is null, holds a null or non-finite element, or has
    a length other than the most common one are left out. The dimension is
    found with one small aggregate, then the array is unpacked into columns
    so distance arithmetic stays in generated code.
    """
    emb = embeddings.select(F.col("vec_id").alias("point_id"), F.col("embedding").cast("array<double>").alias("v"))
    ok = emb.filter(
        F.col("v").isNotNull()
        & F.forall("v", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != F.lit(float("inf"))))
    )
    top = (
        ok.groupBy(F.size("v").alias("n")).count()
        .orderBy(F.col("count").desc(), F.col("n").asc())
        .limit(1)
        .collect()
    )
    if not top:
        raise ValueError("no usable embeddings")
    dim = int(top[0]["n"])
    names = [f"c{i:03d}" for i in range(dim)]
    pts = ok.filter(F.size("v") == dim).select(
        "point_id", *[F.col("v").getItem(i).alias(n) for i, n in enumerate(names)]
    )
    return pts, names


def to_points(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Pack numeric columns into one ``features`` array per row: point_id, features."""
    return df.select(F.col(id_col).alias("point_id"), F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def to_columns(points: DataFrame, names: Sequence[str], features: str = "features") -> DataFrame:
    """Unpack a ``features`` array into one double column per name (the operators' layout)."""
    keep = [c for c in points.columns if c != features]
    return points.select(*keep, *[F.col(features).getItem(i).alias(n) for i, n in enumerate(names)])
