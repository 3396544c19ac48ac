"""SimHash near-duplicates, found exactly with vantage-point trees.

Distinct 64-bit fingerprints are split by their Hamming distance to vantage
points. A fingerprint lives in one shard, but is also sent to every shard that
its search ball may overlap (triangle bounds), so each shard finds its pairs
alone. Inside a shard the same splitting goes on down to small leaves. Shards
return links to one member of each local group, never all pairs, and the
groups are joined on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clumps.llm.components import spanning_links
from clumps.llm.text import annotate
from clumps.operators.components import smallest_reachable
from clumps.session import reliable_checkpoint

# Fingerprints the top of the tree is fitted on, those a shard should hold, and those a leaf compares directly.
TREE_SAMPLE = 20_000
SHARD_ROWS = 20_000
LEAF_ROWS = 96


def fingerprints(documents: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Documents with their 64-bit SimHash in the long column ``name``.

    Texts have A-Z lower-cased and are split at ASCII white space. Every run of
    ``shingle`` words, repeats included, votes with its XXH64 hash (seed 42);
    shorter texts are one run. A bit is set if more than half the hashes have it. Texts
    without words, null included, get zero. Texts are read as bytes, so they need not be valid UTF-8.
    """
    texts = lambda part: part.column(text).cast(pa.large_binary()).to_pylist()
    return annotate(documents, name, LongType(), lambda part: pa.array([_simhash(t, shingle) for t in texts(part)], pa.int64()), text)


def _simhash(text: bytes | None, shingle: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle, len(words)))), strict=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 255):  # so that eight-bit sums cannot overflow
        bits = np.unpackbits(hashes[k : k + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame, max_bits: int = 2, shingle: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key reachable over links. Equal
    fingerprints, such as those of copies and of empty texts, are always
    linked. Rows that repeat a key are returned as often as they occur; rows without
    a key are compared too, and a group without any key has a null component.
    """
    hashed = reliable_checkpoint(fingerprints(documents.select(F.col(key).cast("long").alias(key), text), shingle, text).select(key, "fingerprint"))
    distinct = reliable_checkpoint(hashed.groupBy("fingerprint").agg(F.min(key).alias("first_key")))
    components = smallest_reachable(fingerprint_links(distinct.select("fingerprint"), max_bits))
    classes = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    classes = classes.withColumn("class", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("class").agg(F.min("first_key").alias("component_id"))
    members = classes.join(smallest, "class").select("fingerprint", "component_id")
    return hashed.join(members, "fingerprint").select(key, "fingerprint", "component_id")


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``max_bits`` of each other.

    The links span every group that the full set of pairs would join.
    """
    count = distinct.count()
    sample = [r[0] for r in distinct.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).collect()]
    levels = int(np.ceil(np.log2(max(1, count / SHARD_ROWS))))
    tree = _grow(np.array(sample, np.int64).view(np.uint64), levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for shard, (rows, home) in enumerate(_reach(tree, values.view(np.uint64), max_bits)):
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), shard, np.int32)), pa.array(values[rows]), pa.array(home)], names=["shard", "fingerprint", "home"]
                    )

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        values, home = shard["fingerprint"].to_numpy(), shard["home"].to_numpy()
        a, b = _local_links(values.view(np.uint64), np.flatnonzero(home), np.arange(len(values)), max_bits)
        return pd.DataFrame({"a": values[a], "b": values[b]})

    dealt = distinct.mapInArrow(deal, "shard int, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInPandas(link, "a long, b long")


def _split(values: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve ``values`` best, out of a few; none if they can't be parted."""
    best = None
    for point in values[:: max(1, len(values) // 4)][:4]:
        distance = np.bitwise_count(values ^ point)
        radius = int(np.median(distance))
        for r in (radius - 1, radius):
            inner = np.count_nonzero(distance <= r)
            if 0 < inner < len(values) and (best is None or abs(2 * inner - len(values)) < best[0]):
                best = (abs(2 * inner - len(values)), point, r)
    return best[1:] if best else None


def _grow(values: np.ndarray, levels: int) -> tuple | None:
    """The top of the tree: (vantage point, radius, inner tree, outer tree), or none for a shard."""
    cut = _split(values) if levels and len(values) > 1 else None
    if cut is None:
        return None
    inner = np.bitwise_count(values ^ cut[0]) <= cut[1]
    return (*cut, _grow(values[inner], levels - 1), _grow(values[~inner], levels - 1))


def _reach(tree: tuple | None, values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shard in order: the positions whose search ball overlaps it, and whether they live there."""

    def walk(node: tuple | None, rows: np.ndarray, home: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if node is None:
            yield rows, home
            return
        point, radius, inner, outer = node
        distance = np.bitwise_count(values[rows] ^ point).astype(np.int64)
        near, far = distance <= radius + max_bits, distance > radius - max_bits
        yield from walk(inner, rows[near], home[near] & (distance[near] <= radius))
        yield from walk(outer, rows[far], home[far] & (distance[far] > radius))

    return walk(tree, np.arange(len(values)), np.ones(len(values), bool))


def _local_links(values: np.ndarray, points: np.ndarray, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of links that join each query with the points within ``max_bits``."""
    found_a, found_b, stack = [], [], [(points, queries)]
    while stack:
        points, queries = stack.pop()
        cut = _split(values[points]) if len(points) > LEAF_ROWS else None
        if cut is not None:
            at = np.bitwise_count(values[points] ^ cut[0]) <= cut[1]
            distance = np.bitwise_count(values[queries] ^ cut[0]).astype(np.int64)
            near, far = queries[distance <= cut[1] + max_bits], queries[distance > cut[1] - max_bits]
            if max(len(near), len(far)) < len(queries) or max(at.sum(), (~at).sum()) < 0.9 * len(points):
                stack += [(points[at], near), (points[~at], far)]
                continue
        for k in range(0, len(queries), 1024):
            block = queries[k : k + 1024]
            q, p = np.nonzero(np.bitwise_count(values[block][:, None] ^ values[points]) <= max_bits)
            other = block[q] != points[p]
            a, b = spanning_links(block[q[other]], points[p[other]])
            found_a.append(a)
            found_b.append(b)
    return (np.concatenate(found_a), np.concatenate(found_b)) if found_a else (np.zeros(0, int), np.zeros(0, int))
