"""Prefix tree of conversations: which openings are shared, by how many, and what sharing saves.

Conversations are sorted by their turns and cut into shards at splitters, which are
sampled conversations. A node of the tree can only reach over a cut if it lies on
a splitter's path, so these paths (the skeleton) are sent to all tasks. Each shard
finishes all of its other nodes alone. For skeleton nodes it gives partial figures,
which are added up afterwards. Equal conversations are split by their ids, so that a
conversation with very many copies is spread over shards as well.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clumps.session import scratch_path

# Bytes of the hash that stands for one turn in a path.
TURN_BYTES = 16

# Turns in a shard, and the most shards. Beyond these, shards grow.
SHARD_TURNS = 25_000
MAX_SHARDS = 1 << 16

# Sampled conversations per shard: more make shards more even.
OVERSAMPLING = 8

# A splitter follows a conversation for at most so many turns. Copies of longer ones share a shard.
SPLITTER_TURNS = 128

# Most nodes on the paths of all splitters.
SKELETON_NODES = 500_000

_NODES = (
    "depth int, n_convs long, conv_id long, parent_conv_id long, n_children long, n_leaves long, "
    "saved_tokens long, ends binary, words long, skeleton int, parent_skeleton int, shard int"
)


class Splitter(NamedTuple):
    """A cut in the order of (path, conv_id), and the skeleton node at each depth of its path."""

    path: bytes
    conv_id: int
    nodes: list[int]


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Per conversation: conv_id, path (a hash per turn, one after the other) and words (per turn)."""
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce("turns", F.array())
    hashes = F.transform(turns, lambda t: F.md5(F.concat_ws(":", F.length(role(t)), role(t), text(t)).cast("binary")))
    words = F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(r"[^\x20\x09-\x0D]+")))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(hashes, "")).alias("path"), words.alias("words")
    )


def _common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths share at their beginning."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
    return int(differ[0] if len(differ) else size) // TURN_BYTES


def skeleton(cuts: Iterable[tuple[bytes, int]]) -> list[Splitter]:
    """Splitters in order; nodes that several paths share have one number, and the root is 0."""
    splitters: list[Splitter] = []
    made = 1
    for path, conv_id in sorted(set(cuts)):
        shared = [0]
        if splitters:
            shared = splitters[-1].nodes[: _common_turns(splitters[-1].path, path) + 1]
        new = len(path) // TURN_BYTES + 1 - len(shared)
        splitters.append(Splitter(path, conv_id, [*shared, *range(made, made + new)]))
        made += new
    return splitters


def pick_splitters(paths: DataFrame, shards: int) -> list[Splitter]:
    """Cuts for so many shards, evenly spaced in a sample of the conversations of bounded size."""
    start = F.substring("path", 1, SPLITTER_TURNS * TURN_BYTES)
    picked = paths.orderBy(F.xxhash64("conv_id"), "conv_id").limit(shards * OVERSAMPLING).select(start, "conv_id")
    sample = sorted((bytes(path), conv_id) for path, conv_id in picked.collect())
    longest = max((len(path) // TURN_BYTES for path, _ in sample), default=0)
    shards = min(shards, SKELETON_NODES // (longest + 1))
    return skeleton(sample[len(sample) * k // shards] for k in range(1, shards) if sample)


def shard_nodes(shard: int, paths: pa.Array, conv_ids: np.ndarray, words: np.ndarray, splitters: list[Splitter]) -> Iterator[dict]:
    """Columns of the nodes of one shard, whose conversations are sorted by (path, conv_id), deepest first.

    ``words`` has one entry per turn. Skeleton nodes have their number and partial figures; all others have -1 and whole figures.
    """
    offsets = np.frombuffer(paths.buffers()[1], np.int32)[paths.offset : paths.offset + len(paths) + 1].astype(np.int64)
    data = np.frombuffer(paths.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].view(np.uint64).reshape(-1, TURN_BYTES // 8)
    first = (offsets - offsets[0]) // TURN_BYTES
    depths = np.diff(first)
    before = splitters[shard - 1] if shard else Splitter(b"", 0, [0])
    after = splitters[shard] if shard < len(splitters) else Splitter(b"", 0, [0])
    low, high = _common_turns(before.path, paths[0].as_py()), _common_turns(after.path, paths[-1].as_py())

    # Members and nodes of every depth: a node begins where a conversation leaves the path of the one above it.
    levels, members, new = [], np.arange(len(depths)), np.zeros(len(depths), bool)
    new[0] = True
    depth = 0
    while len(members):
        starts = np.flatnonzero(new)
        levels.append((members, starts))
        deeper = depths[members] > depth
        node = (np.cumsum(new) - 1)[deeper]
        members = members[deeper]
        turn = data[first[members] + depth]
        new = np.ones(len(members), bool)
        new[1:] = (node[1:] != node[:-1]) | (turn[1:] != turn[:-1]).any(axis=1)
        depth += 1

    children: dict | None = None
    for depth in reversed(range(len(levels))):
        members, starts = levels[depth]
        count = np.diff(np.append(starts, len(members)))
        number = np.full(len(starts), -1)
        if depth <= high:
            number[-1] = after.nodes[depth]
        if depth <= low:
            number[0] = before.nodes[depth]
        heads = members[starts]
        last = words[first[heads] + depth - 1] if depth else np.zeros(len(starts), np.int64)
        ended = np.add.reduceat((depths[members] == depth).astype(np.int64), starts)
        node = {
            "depth": np.full(len(starts), depth),
            "n_convs": count,
            "conv_id": np.minimum.reduceat(conv_ids[members], starts),
            "n_children": np.zeros(len(starts), np.int64),
            "n_leaves": np.zeros(len(starts), np.int64),
            "saved_tokens": np.where(number < 0, (count - 1) * last, 0),
            "ends": [conv_ids[h : h + e] for h, e in zip(heads, ended)],
            "skeleton": number,
            "words": last,
        }
        if children is not None:
            # Members of a child are members of its parent, so its first member tells the parent.
            parent = np.searchsorted(heads, children["head"], "right") - 1
            # Skeleton children are added where all shards' figures are known.
            whole = children["skeleton"] < 0
            for name, values in (("n_children", 1), ("n_leaves", children["n_leaves"][whole]), ("saved_tokens", children["saved_tokens"][whole])):
                np.add.at(node[name], parent[whole], values)
            children["parent_conv_id"] = node["conv_id"][parent]
            children["parent_skeleton"] = number[parent]
            yield children
        node["n_leaves"][(node["n_children"] == 0) & (number < 0)] = 1
        children = node | {"head": heads}
    yield children | {"parent_conv_id": np.zeros(1, np.int64), "parent_skeleton": np.array([-1])}


def _finish_shards(splitters: list[Splitter]):
    """A function that turns sorted (shard, conv_id, path, words) into rows of nodes, shard by shard."""
    fields = [field.split() for field in _NODES.split(", ")]
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}

    def finished(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: rows.column(name).chunk(0)
        shard = rows.column("shard")[0].as_py()
        for nodes in shard_nodes(shard, column("path"), column("conv_id").to_numpy(), column("words").flatten().to_numpy(), splitters):
            nodes["shard"] = np.full(len(nodes["depth"]), shard)
            nodes["ends"] = [",".join(map(str, ids.tolist())).encode() for ids in nodes["ends"]]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[name], kinds[kind]) for name, kind in fields], names=[name for name, _ in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for start, end in zip(cuts, cuts[1:]):
                if held and end > start and held[0].column("shard")[0].as_py() != shards[start]:
                    yield from finished(held)
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield from finished(held)

    return run


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per skeleton node, the digest of its ends, which come in the order of the shards."""
    node, digest, empty = None, hashlib.sha256(), True
    row = lambda: pa.RecordBatch.from_pydict({"skeleton": pa.array([node], pa.int32()), "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for skeleton_node, ends in zip(batch.column("skeleton").to_pylist(), batch.column("ends")):
            if skeleton_node != node:
                if node is not None:
                    yield row()
                node, digest, empty = skeleton_node, hashlib.sha256(), True
            ends = ends.as_py()
            if ends:
                digest.update(ends if empty else b"," + ends)
                empty = False
    if node is not None:
        yield row()


def _skeleton_nodes(rows: DataFrame, splitters: list[Splitter]) -> list[dict]:
    """Whole figures of the skeleton nodes, from the partial ones of all shards."""
    partial = rows.groupBy("skeleton").agg(
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        *(F.max(name).alias(name) for name in ("depth", "words")),
        F.min("conv_id").alias("conv_id"),
    )
    ends = rows.select("skeleton", "shard", "ends").repartition("skeleton").sortWithinPartitions("skeleton", "shard")
    digests = {r["skeleton"]: r["ends_sha256"] for r in ends.mapInArrow(_end_digests, "skeleton int, ends_sha256 string").collect()}
    nodes = {r["skeleton"]: r.asDict() | {"ends_sha256": digests[r["skeleton"]], "parent_conv_id": None} for r in partial.collect()}
    parents = {child: parent for s in splitters for parent, child in zip(s.nodes, s.nodes[1:])}
    # Children have higher numbers than their parents.
    for number in sorted(nodes, reverse=True):
        node = nodes[number]
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if number:
            parent = nodes[parents[number]]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = parent["conv_id"]
    return list(nodes.values())


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node: a distinct sequence of first turns. The root has no turn and all conversations.

    ``conversations`` has conv_id and turns, an array of (role, text). Missing turns,
    roles and texts are empty; rows without a conv_id are left out; equal rows
    count one by one. Without conversations there are no nodes.

    Columns: conv_id (the smallest one that begins with these turns; with depth it names the
    node and leads to its text), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (childless nodes of the subtree), saved_tokens (words that need not be repeated
    when the subtree's conversations share their turns) and ends_sha256 (digest of the
    ids of the conversations that end here, ascending, comma-joined).
    """
    spark = conversations.sparkSession
    stored = scratch_path(spark, "conversation-paths")
    conversation_paths(conversations).write.parquet(stored)
    paths = spark.read.parquet(stored)
    turns = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    splitters = pick_splitters(paths, min(MAX_SHARDS, turns // SHARD_TURNS + 1))
    cuts = [(s.path, s.conv_id) for s in splitters]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shards = pa.array([bisect_right(cuts, place) for place in places], pa.int32())
            yield pa.RecordBatch.from_arrays([shards, *batch.columns], names=["shard", *batch.schema.names])

    dealt = paths.mapInArrow(deal, "shard int, conv_id long, path binary, words array<int>")
    dealt = dealt.repartitionById(len(cuts) + 1, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
    made = scratch_path(spark, "conversation-nodes")
    dealt.mapInArrow(_finish_shards(splitters), _NODES).write.parquet(made)
    rows = spark.read.parquet(made)

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared = spark.createDataFrame(_skeleton_nodes(rows.where("skeleton >= 0"), splitters), "skeleton int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    parents = shared.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("shared_parent"))
    own = rows.where("skeleton < 0").join(F.broadcast(parents), "parent_skeleton", "left")
    own = own.withColumn("parent_conv_id", F.coalesce("shared_parent", "parent_conv_id")).withColumn("ends_sha256", F.sha2("ends", 256))
    return own.select(columns).unionByName(shared.select(columns))
