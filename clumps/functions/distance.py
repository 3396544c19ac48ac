"""Euclidean distances as Column expressions.

Squared distances are summed dimension by dimension in index order,
``(a0-b0)*(a0-b0) + (a1-b1)*(a1-b1) + ...``, the same order the NumPy
kernels use, so every engine produces bit-identical values and ties are
decided the same way everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def squared_distance(a: Sequence, b: Sequence) -> Column:
    """Squared Euclidean distance between two points given as coordinate columns."""
    if len(a) != len(b) or not a:
        raise ValueError("points must have the same, non-zero dimension")
    total = None
    for ca, cb in zip(a, b):
        diff = _as_col(ca) - _as_col(cb)
        term = diff * diff
        total = term if total is None else total + term
    return total


def squared_distance_to_literal(coords: Sequence, point: Sequence[float]) -> Column:
    """Squared distance from coordinate columns to a fixed point."""
    return squared_distance(coords, [F.lit(float(v)) for v in point])


def distance(a: Sequence, b: Sequence) -> Column:
    """Euclidean distance between two points given as coordinate columns."""
    return F.sqrt(squared_distance(a, b))
