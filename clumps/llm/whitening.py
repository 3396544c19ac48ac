"""Embedding whitening from exact integer statistics.

Entries become integers. The bits of each dimension are packed across rows into
64-bit words, one word row per bit plane. The number of ones that two planes share
is a popcount of their AND, and its weighted sum over all planes is the exact sum of
products of two dimensions. Sums of integers don't depend on their order, so the
covariance is the same on every run and for every partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from clumps.session import collect_bounded

# Integers per unit of an entry.
SCALE = 1024

# Integers are held within this range, so that differences fit 64 bits.
LARGEST = 1 << 62

# Most dimensions: the covariance of all pairs is held on the driver.
MAX_DIMENSIONS = 4096

_LIMB_BITS = 40
_CELLS = 1 << 19


class Whitening(NamedTuple):
    """Statistics of the fitted vectors, as integers, and their strongest directions.

    ``directions`` has one unit vector a row, by falling ``variances`` (in squared
    integer steps); ``explained`` is each one's share of the total variance.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def is_finite_vector(vector: str) -> Column:
    """Whether a vector is present and all its entries are finite numbers."""
    whole = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(whole, F.lit(False))


def integers(column: pa.Array) -> np.ndarray:
    """One row of 64-bit integers a vector; the missing ends of shorter vectors are 0."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    entries = np.asarray(column.flatten().to_numpy(zero_copy_only=False), np.float64)
    matrix = np.zeros((len(column), lengths.max(initial=0)), np.int64)
    with np.errstate(over="ignore"):
        steps = np.clip(np.floor(entries * SCALE), -LARGEST, LARGEST)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = steps.astype(np.int64)
    return matrix


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bits of an unsigned (rows, dimensions) matrix as words: (dimensions, planes, words)."""
    planes = max(1, int(values.max(initial=0)).bit_length())
    rows = np.zeros((values.shape[1], planes, -len(values) % 64 + len(values)), np.uint8)
    for plane in range(planes):
        rows[:, plane, : len(values)] = (values.T >> np.uint64(plane)) & np.uint64(1)
    return np.packbits(rows, axis=2).view(np.uint64)


def products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of every two columns of an unsigned matrix, by AND and popcount."""
    planes = bit_planes(values)
    n_planes = planes.shape[1]
    small = 2 * n_planes + len(values).bit_length() < 63
    weights = np.array([1 << plane for plane in range(n_planes)], np.int64 if small else object)
    total = np.zeros((len(planes), len(planes)), weights.dtype)
    for a in range(len(planes)):
        for plane in range(n_planes):
            shared = np.bitwise_count(planes[a:] & planes[a, plane]).sum(axis=2, dtype=np.int64)
            total[a, a:] += weights[plane] * (shared @ weights)
    return np.triu(total) + np.triu(total, 1).T


def scatter(matrix: np.ndarray) -> np.ndarray:
    """Sums of products of the columns of an integer matrix with an added column of ones.

    The last row and column thus hold the sums; the last entry is the number of rows.
    """
    low = matrix.min(axis=0)
    shifted = matrix.astype(np.uint64) - low.astype(np.uint64)
    total = products(np.column_stack([shifted, np.ones(len(matrix), np.uint64)])).astype(object)
    low = np.append(low, 0).astype(object)
    sums = total[-1].copy()
    total += np.outer(low, sums) + np.outer(sums, low) + len(matrix) * np.outer(low, low)
    total[-1] = total[:, -1] = sums + len(matrix) * low
    return total


def _task_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per pair of dimensions (a <= b; -1 is the column of ones), with its total in three limbs."""
    total = np.zeros((1, 1), object)
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            width = max(1, len(batch.column(0)[at]))
            part = integers(batch.column(0).slice(at, max(64, _CELLS // width)))
            at += len(part)
            found = scatter(part)
            size = max(len(found), len(total))
            grown = np.zeros((size, size), object)
            for block in (total, found):
                # The column of ones stays last.
                places = np.append(np.arange(len(block) - 1), size - 1)
                grown[np.ix_(places, places)] += block
            total = grown
    if total[-1, -1]:
        a, b = np.triu_indices(len(total))
        names = np.append(np.arange(len(total) - 1), -1)
        values, mask = total[a, b], (1 << _LIMB_BITS) - 1
        limbs = [values & mask, (values >> _LIMB_BITS) & mask, values >> 2 * _LIMB_BITS]
        yield pa.RecordBatch.from_arrays([pa.array(names[a], pa.int32()), pa.array(names[b], pa.int32()), *(pa.array(x.tolist(), pa.int64()) for x in limbs)], names=["a", "b", "low", "mid", "high"])


def fit_whitening(vectors: DataFrame, components: int, vector: str = "embedding") -> Whitening:
    """The covariance of all finite vectors and its strongest ``components`` directions.

    An entry c counts as floor(1024 c). Vectors that are null or hold null or non-finite
    entries are left out; shorter vectors are filled up with zeros. Every task
    sends one row per pair of dimensions, whatever its number of vectors.
    """
    totals = vectors.where(is_finite_vector(vector)).select(vector).mapInArrow(_task_scatter, "a int, b int, low long, mid long, high long")
    totals = totals.groupBy("a", "b").agg(*(F.sum(limb).alias(limb) for limb in ("low", "mid", "high")))
    rows = collect_bounded(totals, (MAX_DIMENSIONS + 1) * (MAX_DIMENSIONS + 2) // 2, "the covariance")
    size = max((row.a for row in rows), default=-1) + 1
    total = np.zeros((size + 1, size + 1), object)
    for a, b, low, mid, high in rows:
        total[a, b] = total[b, a] = low + (mid << _LIMB_BITS) + (high << 2 * _LIMB_BITS)
    n, sums = total[-1, -1], total[-1, :-1]
    if not n or not size:
        return Whitening(n, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    covariance = ((n * total[:-1, :-1] - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions.T[::-1][:components]
    # What is left of a direction without variance is rounding.
    variances = np.where(variances > variances[0] * size * np.finfo(float).eps, variances, 0.0)
    return Whitening(n, sums.tolist(), directions, variances, variances / (np.trace(covariance) or 1.0))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The finite vectors, with the columns ``whitened`` and ``deviation`` in place of any of these names.

    ``whitened`` has one entry per direction: the centred vector's length along it in
    standard deviations, or null where the fitted vectors don't vary. ``deviation`` is
    the exact squared distance to the mean in integer steps, times n squared; null beyond 38 digits.
    """
    made = [StructField("whitened", ArrayType(DoubleType())), StructField("deviation", DecimalType(38, 0))]
    fields = [f for f in vectors.schema.fields if f.name not in ("whitened", "deviation")]
    size, flat = len(model.sums), model.variances == 0
    scale = np.where(flat, np.nan, np.sqrt(np.where(flat, 1.0, model.variances)))
    sums = np.array(model.sums, object)
    mean = (sums / model.n).astype(np.float64) if size else np.zeros(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = integers(batch.column(vector))
            matrix = np.pad(matrix, ((0, 0), (0, size - matrix.shape[1])))
            white = (matrix - mean) @ model.directions.T / scale if size else np.zeros((len(matrix), 0))
            lengths = pa.array(np.arange(len(matrix) + 1) * white.shape[1], pa.int32())
            white = pa.ListArray.from_arrays(lengths, pa.array(white.ravel(), from_pandas=True))
            reach = model.n * int(np.abs(matrix).max(initial=0)) + max(map(abs, model.sums), default=0)
            exact = np.int64 if size * reach**2 < 1 << 63 else object
            squares = ((model.n * matrix.astype(exact) - sums.astype(exact)) ** 2).sum(axis=1).tolist()
            squares = pa.array([s if s < 10**38 else None for s in squares], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in fields), white, squares], names=[*(f.name for f in fields), "whitened", "deviation"])

    return vectors.where(is_finite_vector(vector)).mapInArrow(run, StructType([*fields, *made]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity, over all rows.

    Directions without variance don't count.
    """
    entry = lambda k: F.get("whitened", F.lit(k))
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    if not pairs:
        return 0.0
    row = whitened.agg(*(F.covar_pop(entry(a), entry(b)) for a, b in pairs)).first()
    return max((abs(value - (a == b)) for (a, b), value in zip(pairs, row) if value is not None), default=0.0)
