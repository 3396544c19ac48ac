"""Near-duplicate vectors by NN-descent: neighbours of neighbours become neighbours.

The first graph comes from random hyperplanes: vectors on the same sides are
compared in small chunks. In each round the neighbours of every vector
are compared with one another and every vector keeps its best. All links seen on the way
count, also those that don't fit into the lists. Where lists are full of links, the
descent is repeated with neighbours from other groups only, until no list is full.
Each group that links join is then compared as a whole, block by block. A sample of vectors is also compared with all others to
measure recall; below the target the descent goes on with longer lists, and in the end all
vectors of a label are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clumps.llm.components import spanning_links
from clumps.operators.components import smallest_reachable
from clumps.session import reliable_checkpoint

NEIGHBOURS = 8
LONGEST = 64
TABLES = 8
CHUNK = 256
BLOCK = 1024
AUDITED = 1000
TARGET_RECALL = 0.98

# Graph similarities are single precision; links are decided in double precision among slightly wider candidates.
_MARGIN = 1e-4


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels and lengths are equal and their cosine is at least
    ``threshold``. ``n_links`` counts the other vectors linked, ``component_id`` is the smallest key reachable,
    and ``kept`` marks the vector that has it. Equal vectors always link. Vectors that are null, empty,
    zero or hold null or non-finite numbers, and those without a label, link with nothing.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(key).cast("long").alias("vec"), F.when(finite & F.col(label).isNotNull() & F.col(key).isNotNull(), F.col(vector)).alias("vector"), F.col(label).alias("label"))
    usable = rows.where(F.col("vector").isNotNull())
    distinct = usable.groupBy("label", "vector").agg(F.min("vec").alias("id"), F.count("*").alias("copies"))
    space = F.xxhash64("label", F.size("vector")).alias("space")
    nodes = reliable_checkpoint(distinct.select("id", space, "copies", F.col("vector").cast("array<double>").alias("vector")).mapInArrow(_units, "id long, space long, copies long, unit binary"))

    links = reliable_checkpoint(_block_links(nodes, _groups(nodes, threshold - _MARGIN), threshold))
    counts = links.where("linked is null").groupBy("id").agg(F.sum("n").alias("others"))
    groups = smallest_reachable(links.where("linked is not null").select(F.col("id").alias("a"), F.col("linked").alias("b")))
    nodes = nodes.select("id", "copies").join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    classes = distinct.select("id", "label", "vector").join(nodes, "id")
    of_copies = classes.select("label", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    found = rows.join(of_copies, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec")
    return found.select(F.col("vec").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec") == component, F.lit(True)).alias("kept"))


def _groups(nodes: DataFrame, wide: float) -> DataFrame:
    """Groups (node, component) that hold all links: what the descent joins, or whole spaces if it misses too much."""
    audit, size, seed = _audited(nodes, wide), NEIGHBOURS, 0
    grouped, near = nodes.withColumn("group", F.col("id")), None
    while size <= LONGEST:
        graph = _descended(_first_graph(grouped, size, wide, seed), grouped, size, wide)
        links = graph.where("near is null").select(F.col("id").alias("a"), F.col("other").alias("b"))
        near = smallest_reachable(links if near is None else links.union(near))
        full = graph.where(F.col("near") >= wide).groupBy("id").count().where(F.col("count") >= size)
        if full.isEmpty():
            if _recall(audit, near) >= TARGET_RECALL:
                return near
            size *= 2
        seed += 1
        grouped = nodes.join(near.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("component", "id"))
        grouped = reliable_checkpoint(grouped.drop("component"))
    return nodes.select(F.col("id").alias("node"), F.col("space").alias("component"))


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length one, as bytes."""
    for batch in batches:
        units = []
        for vector in batch.column("vector").to_pylist():
            v = np.array(vector, float)
            v /= np.abs(v).max()
            units.append((v / np.sqrt(v @ v)).tobytes())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "space", "copies")), pa.array(units, pa.binary())], names=["id", "space", "copies", "unit"])


def _matrix(units: Iterable[bytes], kind: type = np.float32) -> np.ndarray:
    units = list(units)
    return np.frombuffer(b"".join(units), float).reshape(len(units), -1).astype(kind)


# The neighbours in a vector's list have a similarity; other links have none.
_EDGE = "id long, other long, near float"


def _met(ids: np.ndarray, groups: np.ndarray, units: np.ndarray, size: int, wide: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare vectors of different groups: the ``size`` best others of each, and links that join all that are close."""
    near = units @ units.T
    near[groups[:, None] == groups] = -2
    size = min(size, len(ids) - 1)
    if size < 1:
        return []
    best = np.argpartition(-near, size - 1, axis=1)[:, :size]
    found = np.take_along_axis(near, best, axis=1).ravel()
    apart = found > -1.5
    a, b = spanning_links(*(ids[k] for k in np.nonzero(near >= wide)))
    return [(np.repeat(ids, size)[apart], ids[best.ravel()][apart], found[apart]), (a, b, np.full(len(a), np.nan))]


def _edges(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ids, others, near = (np.concatenate(c) if parts else np.zeros(0) for c in (zip(*parts, strict=True) if parts else ((), (), ())))
    columns = [pa.array(ids, pa.int64()), pa.array(others, pa.int64()), pa.array(near.astype(np.float32), pa.float32(), from_pandas=True)]
    return pa.RecordBatch.from_arrays(columns, names=["id", "other", "near"])


def _first_graph(nodes: DataFrame, size: int, wide: float, seed: int) -> DataFrame:
    """Compare vectors on the same sides of random hyperplanes, in chunks along one more direction.

    Each space has as many planes as its own size needs; small ones have none and are compared whole.
    """
    large = nodes.groupBy("space").count().where(F.col("count") > CHUNK // 2)
    planes_of = large.select("space", F.ceil(F.log2(F.col("count") / (CHUNK // 2))).cast("int").alias("planes"))

    def sides(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, wanted = np.array([len(u) for u in batch.column("unit").to_pylist()]), batch.column("planes").to_numpy()
            for length, bits in np.unique(np.stack([sizes, wanted]), axis=1).T:
                part = batch.filter(pa.array((sizes == length) & (wanted == bits)))
                units = _matrix(part.column("unit").to_pylist())
                for table in range(TABLES if bits else 1):
                    planes = np.random.default_rng([seed, table]).standard_normal((units.shape[1], bits + 1)).astype(np.float32)
                    along = units @ planes
                    side = (along[:, :bits] > 0) @ (1 << np.arange(bits)) * TABLES + table
                    columns = [part.column("id"), part.column("space"), pa.array(side.astype(np.int64)), pa.array(along[:, -1]), part.column("group"), part.column("unit")]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "space", "side", "along", "group", "unit"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def chunk() -> pa.RecordBatch:
            _, ids, groups, units = zip(*waiting, strict=True)
            return _edges(_met(np.array(ids), np.array(groups), _matrix(units), size, wide))

        for batch in batches:
            for space, side, *row in zip(*(batch.column(c).to_pylist() for c in ("space", "side", "id", "group", "unit")), strict=True):
                # Vectors alone on their side are compared with the next side's, so that each has neighbours.
                if waiting and (waiting[0][0][0] != space or len(waiting) == CHUNK or (waiting[-1][0][1] != side and len(waiting) > size)):
                    yield chunk()
                    waiting.clear()
                waiting.append(((space, side), *row))
        if waiting:
            yield chunk()

    sized = nodes.join(F.broadcast(planes_of), "space", "left").select("id", "space", "group", "unit", F.coalesce("planes", F.lit(0)).alias("planes"))
    dealt = sized.mapInArrow(sides, "id long, space long, side long, along float, group long, unit binary")
    return _shortened(dealt.repartition("space", "side").sortWithinPartitions("space", "side", "along", "id").mapInArrow(compare, _EDGE), size)


def _shortened(edges: DataFrame, size: int) -> DataFrame:
    """The ``size`` best neighbours of every vector, and all links."""
    edge, listed = F.struct("near", "other"), F.col("near").isNotNull()
    lists = edges.groupBy("id").agg(F.sort_array(F.collect_set(F.when(listed, edge)), asc=False).alias("all"), F.collect_set(F.when(~listed, edge)).alias("links"))
    best = lists.select("id", F.explode(F.concat(F.slice("all", 1, size), "links")).alias("e"))
    return reliable_checkpoint(best.select("id", F.col("e.other").alias("other"), F.col("e.near").alias("near")))


def _descended(graph: DataFrame, nodes: DataFrame, size: int, wide: float, rounds: int = 4) -> DataFrame:
    """Compare the neighbours of every vector with one another until few lists change."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for members in batch.column("members").to_pylist():
                ids, groups = (np.array([m[c] for m in members]) for c in ("id", "group"))
                parts += _met(ids, groups, _matrix(m["unit"] for m in members), 4, wide)
            yield _edges(parts)

    for _ in range(rounds):
        lists = graph.where("near is not null")
        turned = lists.select(F.col("other").alias("id"), F.col("id").alias("other"), "near")
        # A vector that many others name takes part with its closest ones; the rest meet at their other neighbours.
        around = lists.union(turned.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(16))).groupBy("id", "part").agg(F.max(F.struct("near", "other")).alias("e")).select("id", "e.other", "e.near"))
        members = around.select(F.col("id").alias("at"), F.col("other").alias("id")).union(nodes.select(F.col("id").alias("at"), "id")).distinct()
        met = members.join(nodes.select("id", "group", "unit"), "id").groupBy("at").agg(F.collect_list(F.struct("id", "group", "unit")).alias("members"))
        after = _shortened(graph.union(met.select("members").mapInArrow(join, _EDGE)), size)
        changed = after.where("near is not null").join(lists, ["id", "other"], "left_anti").count()
        graph = after
        if changed <= 0.02 * lists.count():
            break
    return graph


def _audited(nodes: DataFrame, threshold: float) -> DataFrame:
    """All close pairs of a fixed-size sample of vectors, by comparing it with every vector."""
    sample = nodes.orderBy(F.xxhash64("id")).limit(AUDITED).select("id", "space", "unit").toPandas()
    shared = nodes.sparkSession.sparkContext.broadcast(sample)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_space = {s: (g["id"].to_numpy(), _matrix(g["unit"])) for s, g in shared.value.groupby("space")}
        for batch in batches:
            frame = batch.to_pandas()
            for space, group in frame.groupby("space"):
                if space in by_space:
                    ids, units = by_space[space]
                    near = _matrix(group["unit"]) @ units.T
                    a, b = np.nonzero(near >= threshold)
                    others = group["id"].to_numpy()[a]
                    apart = others != ids[b]
                    yield _edges([(ids[b][apart], others[apart], near[a, b][apart])])

    return reliable_checkpoint(nodes.select("id", "space", "unit").mapInArrow(compare, _EDGE))


def _recall(audit: DataFrame, near: DataFrame) -> float:
    """The share of its close vectors that an audited vector has in its group, on average."""
    a = near.select(F.col("node").alias("id"), F.col("component").alias("a"))
    b = near.select(F.col("node").alias("other"), F.col("component").alias("b"))
    joined = F.coalesce(F.col("a") == F.col("b"), F.lit(False)).cast("double")
    found = audit.join(a, "id", "left").join(b, "other", "left").groupBy("id").agg(F.avg(joined).alias("share")).agg(F.avg("share")).first()[0]
    return 1.0 if found is None else found


def _block_links(nodes: DataFrame, near: DataFrame, threshold: float) -> DataFrame:
    """Exact links within each group: (id, n, null) with numbers of linked vectors, and (id, null, linked) that join them.

    Groups are cut into blocks, and each pair of blocks is compared in a task of its own.
    """
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = near.withColumnRenamed("node", "id").join(sizes, "component").join(nodes, "id")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = members.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "id", "copies", "unit")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = (group[group["block"] == group[c].iloc[0]] for c in ("low", "high"))
        linked = _matrix(low["unit"], float) @ _matrix(high["unit"], float).T >= threshold
        same = len(low) and group["low"].iloc[0] == group["high"].iloc[0]
        if same:
            np.fill_diagonal(linked, False)
        counts = [(low["id"], linked @ high["copies"].to_numpy())] + ([] if same else [(high["id"], low["copies"].to_numpy() @ linked)])
        a, b = np.nonzero(linked)
        a, b = spanning_links(low["id"].to_numpy()[a], high["id"].to_numpy()[b])
        ids, n = (np.concatenate([c[k] for c in counts]) for k in (0, 1))
        return pd.DataFrame({"id": np.concatenate([ids, a]), "n": pd.array([*n, *[None] * len(a)], "Int64"), "linked": pd.array([*[None] * len(ids), *b], "Int64")})

    return pairs.groupBy("component", "low", "high").applyInPandas(compare, "id long, n long, linked long")
