"""Benchmark decontamination: find benchmark passages inside training documents.

The windows of consecutive words of all benchmark items form a hash set that
is broadcast. Every document's word windows are hashed with a rolling hash,
looked up, and each hit is verified word by word. Benchmarks larger than one
broadcast are taken in blocks, one at a time. Only the hits of a block are written, and its
broadcast is released before the next one, so memory doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from clumps.llm.text import ALPHANUMERIC, Words, annotate, range_hashes, unused_name, words_of
from clumps.session import bounded_broadcast, scratch_path

# Benchmark text per broadcast.
BLOCK_BYTES = 8 << 20

_SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
OVERLAP = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())),
        StructField("spans", ArrayType(_SPAN)),
    ]
)


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    name: str = "overlap",
) -> DataFrame:
    """Documents with a struct column ``name`` that tells what they share with the benchmark.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased. A window is ``window`` consecutive words of an
    item, or all words of a shorter item. The struct holds ``n_words``,
    ``n_hit`` (words inside a shared window), ``items`` (ids of the items with
    shared windows, as sorted strings) and ``spans`` (maximal runs of hit words
    as word positions, end exclusive).

    Null and empty texts have no words and no hits; items without words are
    never found; an item without an id is listed as ``null``. An existing
    column called ``name`` is replaced. Repeated rows each get their result.
    """
    context, blocks = documents.sparkSession.sparkContext, _blocks(benchmark.select(item, item_text))
    block, following = next(blocks), next(blocks, None)
    index = context.broadcast(_index(block, window))
    if following is None:
        return annotate(documents, name, OVERLAP, lambda part: _overlaps(part, index.value, text, None), text)

    # Equal texts share their hits, so a hash of the text leads back to them, also when a lost task runs again.
    row = unused_name(documents, "row")
    numbered, written = documents.drop(name).withColumn(row, F.md5(F.coalesce(text, F.lit("")).cast("binary"))), []
    for block in chain([following], blocks, [None]):
        made = annotate(numbered.select(row, text), name, OVERLAP, lambda part, b=index: _overlaps(part, b.value, text, None), text)
        written.append(scratch_path(documents.sparkSession, "benchmark-hits"))
        made = made.where(F.col(name)["n_hit"] > 0).select(row, F.col(name)["items"].alias("items"), F.col(name)["spans"].alias("spans"))
        made.dropDuplicates([row]).write.parquet(written[-1])
        index.unpersist()
        if block is not None:
            index = context.broadcast(_index(block, window))
    hits = documents.sparkSession.read.parquet(*written).groupBy(row).agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("items", "spans")))
    joined = numbered.join(bounded_broadcast(hits.select(row, F.struct("items", "spans").alias(name))), row, "left").drop(row)
    return annotate(joined, name, OVERLAP, lambda part: _overlaps(part, {}, text, name), text)


def contaminated(overlap: Column | str = "overlap", one_in: int = 20) -> Column:
    """True where at least one word in ``one_in`` lies inside a benchmark window."""
    hit = F.col(overlap) if isinstance(overlap, str) else overlap
    return (hit["n_hit"] > 0) & (hit["n_hit"] * one_in >= hit["n_words"])


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size; one empty block for an empty benchmark."""
    block, size, any_block = [], 0, False
    for item, text in items.toLocalIterator():
        block.append(("null" if item is None else str(item), text or ""))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield block
            block, size, any_block = [], 0, True
    if block or not any_block:
        yield block


def _windows(words: Words, size: int, hashes: np.ndarray) -> np.ndarray:
    """Hash of the ``size`` words from each word on, across text borders too."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return range_hashes(hashes)(starts, starts + size)


def _index(block: Iterable[tuple[str, str]], window: int) -> dict[int, tuple[np.ndarray, np.ndarray, dict]]:
    """By window length: a bit table of hash prefixes, sorted hashes, and each hash's windows with their items."""
    owners: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in block:
        words = words_of(pa.array([text], pa.string()), ALPHANUMERIC)
        own = [words.word(k) for k in range(len(words.starts))]
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            owners[size][b" ".join(own[k : k + size])].add(item)
    index = {}
    for size, by_window in owners.items():
        texts = list(by_window)
        words = words_of(pa.array([t.decode() for t in texts], pa.string()), ALPHANUMERIC)
        hashes = _windows(words, size, words.hashes())[words.first[:-1]]
        verified = defaultdict(list)
        for value, text in zip(hashes.tolist(), texts, strict=True):
            verified[value].append((text, sorted(by_window[text])))
        prefixes = np.zeros(1 << 20, bool)
        prefixes[hashes >> np.uint64(44)] = True
        index[size] = (np.packbits(prefixes), np.unique(hashes), dict(verified))
    return index


def _overlaps(part: pa.RecordBatch, index: dict, text: str, earlier: str | None) -> list[dict]:
    words = words_of(part.column(text), ALPHANUMERIC)
    hashes, count = words.hashes(), len(words.starts)
    steps = np.zeros(count + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    known = part.column(earlier).to_pylist() if earlier else []
    for doc, old in enumerate(known):
        if old is None:
            continue
        items[doc].update(old["items"])
        for span in old["spans"]:
            steps[words.first[doc] + span["start"]] += 1
            steps[words.first[doc] + span["end"]] -= 1
    for size, (packed, targets, verified) in index.items():
        windows = _windows(words, size, hashes)
        maybe = np.flatnonzero(np.unpackbits(packed)[windows >> np.uint64(44)])
        place = np.minimum(np.searchsorted(targets, windows[maybe]), len(targets) - 1)
        maybe = maybe[targets[place] == windows[maybe]]
        docs = np.searchsorted(words.first, maybe, "right") - 1
        within = maybe + size <= words.first[docs + 1]
        for k, doc in zip(maybe[within].tolist(), docs[within].tolist(), strict=True):
            own = b" ".join(words.word(j) for j in range(k, k + size))
            for target, owners in verified[int(windows[k])]:
                if own == target:
                    steps[k] += 1
                    steps[k + size] -= 1
                    items[doc].update(owners)
    hit = np.cumsum(steps)[:-1] > 0
    hits_before = np.concatenate([[0], np.cumsum(hit)])
    result = []
    for doc, (begin, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
        n_hit, spans = int(hits_before[end] - hits_before[begin]), []
        if n_hit:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[begin:end], [False]])))
            spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
        result.append({"n_words": end - begin, "n_hit": n_hit, "items": sorted(items[doc]) if doc in items else [], "spans": spans})
    return result
