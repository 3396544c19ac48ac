"""Whole-column text helpers: byte arrays, word boundaries and 64-bit word hashes.

Texts arrive as Arrow string columns. They are handled in slices of a few
megabytes, so memory is bounded by the slice size or by one very long text.
A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 1 << 21

# Multiplier of the rolling hash: odd, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Word bytes: digits, letters and everything beyond ASCII; or all but white space.
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
LETTERS = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash multiplier's first ``n`` powers and those of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def range_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of (starts, ends) that hashes any ranges of ``values`` (64-bit) in constant time each."""
    forward, _ = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * forward[: len(values)], out=sums[1:])

    def hashed(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (sums[ends] - sums[starts]) * powers(len(values) + 1)[1][starts]

    return hashed


def byte_values(data: np.ndarray) -> np.ndarray:
    """The random 64-bit value that stands for each byte in rolling hashes."""
    return _BYTE_VALUES[data]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes (a one-to-one mapping)."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offsets at which its texts begin and end."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Words(NamedTuple):
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def range_hashes(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Hashes any byte ranges of the lower-cased texts."""
        return range_hashes(byte_values(self.data))

    def hashes(self) -> np.ndarray:
        return mixed(self.range_hashes()(self.starts, self.ends))

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, k: int) -> bytes:
        return self.data[self.starts[k] : self.ends[k]].tobytes()


def words_of(column: pa.Array, letters: np.ndarray) -> Words:
    """The words (maximal runs of ``letters`` bytes) of every text, with A-Z lower-cased."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    before[offsets[offsets < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(here & ~before), np.flatnonzero(here & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            reach = (ends[start - 1] if start else 0) + limit
            stop = max(start + 1, int(np.searchsorted(ends, reach, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def annotate(
    rows: DataFrame, name: str, kind: DataType, values: Callable[[pa.RecordBatch], Iterable], text: str = "text"
) -> DataFrame:
    """``rows`` with the column ``name``, computed slice by slice; a column of that name is replaced."""
    fields = [f for f in rows.schema.fields if f.name != name]
    arrow = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            made = values(part)
            made = made if isinstance(made, pa.Array) else pa.array(made, arrow)
            kept = [part.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*kept, made], names=[*(f.name for f in fields), name])

    return rows.mapInArrow(run, StructType([*fields, StructField(name, kind)]))


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the table is called so."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, training: Column, limit: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """At most ``limit`` labelled documents for fitting a classifier: key, text and label (0 or 1).

    ``training`` is a condition on the key; rows without a label don't count. The rows are picked by a
    hash of their key, so a sample is the same on every run.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & training).select(key, F.col(label).cast("int").alias("label"))
    picked = known.orderBy(F.xxhash64(key), key).limit(limit)
    return documents.select(key, text).join(F.broadcast(picked), key)
