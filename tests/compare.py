"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["xy_points", "point_tags", "center_sets", "point_lines", "label_lines", "orders", "embeddings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[cols].itertuples(index=False)]


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row) -> tuple:
    parts = []
    for v in row:
        if v is None:
            parts.append((0, ""))
        elif isinstance(v, float):
            parts.append((1, f"{v:.6e}"))
        else:
            parts.append((2, str(v)))
    return tuple(parts)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows, floats within a relative tolerance."""
    cols = list(spark_pdf.columns)
    assert sorted(cols) == sorted(duck_pdf.columns), (cols, list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    exact = [c for c in cols if spark_pdf[c].dtype.kind != "f"]
    order = exact + [c for c in cols if c not in exact]
    a = sorted(rows_of(spark_pdf, order), key=_sort_key)
    b = sorted(rows_of(duck_pdf, order), key=_sort_key)
    for ra, rb in zip(a, b):
        assert all(close(x, y, rel) for x, y in zip(ra, rb)), (order, ra, rb)
