"""Removal of long passages that occur more than once in a corpus, byte by byte exact.

The method is suffix sorting by bucket refinement, on sampled suffixes.
Positions are sampled so that equal strings hold equal samples, and each sample stands for a
range of string starts. Samples with the same q-gram, which all strings of a range share, form a bucket.
Buckets are then refined level by level. A range is cut into cells, whose strings share more than the
q-gram: also the pieces that follow and precede it. A cell's bucket is its range's bucket, refined by
the identifiers of the pieces at these later and earlier offsets, so that nothing is
identified twice. At the last level a cell is one start, and its bucket is its whole string.

Cells alone in their bucket are unique, and cells that agree on all that their strings
cover are settled together. Only the rest go on to the next level, with one member of each settled class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from clumps.llm.text import byte_values, mixed, range_hashes, slices, utf8
from clumps.session import reliable_checkpoint

_MEMBER = "id long, at int, lo int, hi int, bucket long, around long"
_NAMES = ["id", "at", "lo", "hi", "bucket", "around"]
_WINDOW = "id long, at int, lo int, hi int, bucket long, base int, text binary"
_LOW = np.uint64(0xFFFFFFFF)


def remove_repeats(documents: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents with ``repeats`` and ``kept``: what repeats in the corpus, and the bytes without it.

    Texts are UTF-8 bytes. A byte repeats if a string of ``length`` bytes that covers it also
    starts at any other place, in the same text or another one. ``repeats``
    are the maximal runs of such bytes as (start, end), end exclusive, and
    ``kept`` joins all other bytes. Every copy is removed, the first one too.
    Null and empty texts have nothing to remove; repeated rows count as further copies. Existing
    columns called ``repeats`` and ``kept`` are replaced. Memory follows the longest text.
    """
    starts = max(1, length * 9 // 16)  # starts of strings that one sample can stand for
    step = max(1, round(starts**0.5))
    numbered = documents.select("*", F.xxhash64(key, text, F.lit(length)).alias("_id"))
    texts = numbered.where(F.octet_length(text) >= length).select(F.col("_id").alias("id"), F.col(text).alias("text"))

    level = _settled(texts.mapInArrow(lambda batches: _samples(batches, length, starts), _MEMBER))
    levels = [level]
    open_ranges = level.where("open").groupBy("id").agg(F.collect_list(F.struct("at", "lo", "hi", "bucket")).alias("ranges"))
    windows = reliable_checkpoint(texts.join(open_ranges, "id").mapInArrow(lambda batches: _windows(batches, length, starts), _WINDOW))
    cells = windows
    for before, width in ((starts, step), (step, 1)):
        refined = cells.mapInArrow(lambda batches, before=before, width=width: _refined(batches, length, starts, before, width), _MEMBER)
        level = _settled(refined)
        levels.append(level)
        cells = level.where("open").join(windows.select("id", "at", "base", "text"), ["id", "at"]).select("id", "at", "lo", "hi", "bucket", "base", "text")

    found = reduce(DataFrame.union, levels).where("repeated").groupBy(F.col("id").alias("_id"))
    found = found.agg(F.collect_list(F.struct("lo", "hi")).alias("_found"))
    joined = numbered.drop("repeats", "kept").join(found, "_id", "left").drop("_id")
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    fields = [f for f in joined.schema.fields if f.name != "_found"]
    schema = StructType([*fields, StructField("repeats", ArrayType(span)), StructField("kept", BinaryType())])
    return joined.mapInArrow(lambda batches: _cut(batches, text, length, [f.name for f in fields]), schema)


def _samples(batches: Iterable[pa.RecordBatch], length: int, starts: int) -> Iterator[pa.RecordBatch]:
    """Of every ``starts`` neighbouring q-grams the one with the lowest hash, and the string starts it stands for."""
    gram = length - starts + 1
    for part in slices(batches, "text"):
        data, offsets = utf8(part.column("text"))
        hashed = range_hashes(byte_values(data))
        places = np.arange(len(data) - gram + 1)
        order = (mixed(hashed(places, places + gram)) & ~_LOW) | places.astype(np.uint64)
        chosen = (_window_minimum(order, starts) & _LOW).astype(np.int64)
        whole = np.zeros(len(data) + 1, np.int64)  # strings that don't leave their text
        np.add.at(whole, offsets[:-1], 1)
        np.add.at(whole, offsets[1:] - length + 1, -1)
        lo = np.flatnonzero(np.cumsum(whole)[: len(chosen)])
        chosen = chosen[lo]
        new = np.flatnonzero(np.diff(chosen, prepend=-1))
        at, lo, hi = chosen[new], lo[new], lo[np.append(new[1:], len(lo)) - 1]
        doc = np.searchsorted(offsets, at, "right") - 1
        ids = part.column("id").to_numpy()[doc]
        grams = mixed(hashed(at, at + gram))
        yield _rows(hashed, ids, at, lo, hi, grams, at - starts + 1, starts, length, offsets[doc], offsets[doc + 1], offsets[doc])


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - size + 1
    return np.minimum(backward[:n], forward[size - 1 : size - 1 + n])


def _rows(hashed, ids, at, lo, hi, bucket, begin, width, length, first, last, base) -> pa.RecordBatch:
    """Members for cells of ``width`` starts from ``begin``, with an identifier of all that their strings cover.

    ``first`` and ``last`` bound the text at hand, ``base`` is where positions count from.
    A cell that leaves the text agrees with no other.
    """
    end = begin + width - 1 + length
    inside = (begin >= first) & (end <= last)
    around = mixed(hashed(np.where(inside, begin, first), np.where(inside, end, first)))
    alone = mixed(ids.view(np.uint64) + mixed((lo - base).astype(np.uint64)))
    columns = (ids, (at - base).astype(np.int32), (lo - base).astype(np.int32), (hi - base).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, bucket.view(np.int64), np.where(inside, around, alone).view(np.int64))], names=_NAMES)


def _windows(batches: Iterable[pa.RecordBatch], length: int, starts: int) -> Iterator[pa.RecordBatch]:
    """The open ranges with the part of the text that their strings can cover."""
    for part in slices(batches, "text"):
        rows = []
        for doc, text, ranges in zip(*(part.column(c).to_pylist() for c in ("id", "text", "ranges")), strict=True):
            data = text.encode()
            for r in ranges:
                base = max(0, r["at"] - starts + 1)
                rows.append((doc, r["at"], r["lo"], r["hi"], r["bucket"], base, data[base : r["at"] + length]))
        kinds = (pa.int64(), *[pa.int32()] * 3, pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["id", "at", "lo", "hi", "bucket", "base", "text"])


def _refined(batches: Iterable[pa.RecordBatch], length: int, starts: int, before: int, width: int) -> Iterator[pa.RecordBatch]:
    """Cells of ``before`` starts cut into cells of ``width``, both aligned to their sample.

    A cell's bucket is the old bucket with the identifiers of the pieces by which the strings share more than before.
    """
    for part in slices(batches, "text"):
        data, offsets = utf8(part.column("text"))
        hashed = range_hashes(byte_values(data))
        at, lo, hi, base = (part.column(c).to_numpy().astype(np.int64) for c in ("at", "lo", "hi", "base"))
        shift = offsets[:-1] - base
        old_begin = lo - (lo - at + starts - 1) % before
        # Cells of the last width of a range may reach beyond it, where the range's strings share nothing more.
        old_end = np.minimum(old_begin + before - 1, at)
        first_cell, last_cell = (lo - old_begin) // width, (hi - old_begin) // width
        count = last_cell - first_cell + 1
        row = np.repeat(np.arange(len(at)), count)
        cell = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first_cell[row]
        begin = old_begin[row] + cell * width
        end = np.minimum(begin + width - 1, old_end[row])
        low, high, move = np.maximum(lo[row], begin), np.minimum(hi[row], end), shift[row]
        earlier = hashed(end + move, old_end[row] + move)
        later = hashed(old_begin[row] + length + move, begin + length + move)
        bucket = mixed(mixed(part.column("bucket").to_numpy().view(np.uint64)[row] + earlier) + later)
        ids = part.column("id").to_numpy()[row]
        yield _rows(hashed, ids, at[row] + move, low + move, high + move, bucket, begin + move, end - begin + 1, length, offsets[row], offsets[row + 1], move)


def _settled(members: DataFrame) -> DataFrame:
    """Members of shared buckets: ``repeated`` if another one agrees on everything, ``open`` if they are to be refined."""
    member = F.struct("id", "at", "lo")
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
    buckets = reliable_checkpoint(buckets.where("n > 1").select("bucket", (F.col("least") < F.col("most")).alias("mixed")))
    shared = reliable_checkpoint(members.join(buckets, "bucket"))
    classes = shared.where("mixed").groupBy("bucket", "around").agg(F.count("*").alias("n"), F.min(member).alias("one"))
    classes = reliable_checkpoint(classes.where("n > 1").drop("n"))
    mixed_members = shared.where("mixed").join(classes, ["bucket", "around"], "left")
    columns = ["id", "at", "lo", "hi", "bucket"]
    alike = shared.where("not mixed").select(*columns, F.lit(True).alias("repeated"), F.lit(False).alias("open"))
    rest = mixed_members.select(*columns, F.col("one").isNotNull().alias("repeated"), (F.col("one").isNull() | (F.col("one") == member)).alias("open"))
    return reliable_checkpoint(alike.union(rest))


def _cut(batches: Iterable[pa.RecordBatch], text: str, length: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Merge the repeated strings of each text and take them out."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for part in slices(batches, text):
        repeats, kept = [], []
        for value, found in zip(part.column(text).to_pylist(), part.column("_found").to_pylist(), strict=True):
            data, spans, at, rest = (value or "").encode(), [], 0, []
            for lo, hi in sorted((r["lo"], r["hi"] + length) for r in found or ()):
                if spans and lo <= spans[-1]["end"]:
                    spans[-1]["end"] = max(hi, spans[-1]["end"])
                else:
                    spans.append({"start": lo, "end": hi})
            for s in spans:
                rest.append(data[at : s["start"]])
                at = s["end"]
            repeats.append(spans)
            kept.append(b"".join([*rest, data[at:]]))
        columns = [*(part.column(n) for n in names), pa.array(repeats, pa.list_(span)), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=[*names, "repeats", "kept"])
