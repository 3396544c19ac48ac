"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. Full pieces are
sequences of their own. The rest is dealt at random into groups of bounded
size, and each group is packed alone by first-fit decreasing, with a
tournament tree over the free room of its sequences.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clumps.llm.text import slices

# Text bytes that one group of documents should hold.
GROUP_BYTES = 2 << 20

# Entries that a worker remembers: words as they stand in texts, and the pieces they split into.
CACHED_WORDS = 200_000
CACHED_PIECES = 300_000

# A word of plain Latin characters can be lower-cased and split here; white space that tokenizers see otherwise.
_PLAIN = re.compile(r"[!-~¡-ɏ]*")
_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_²³¹¼½¾]+|[\d²³¹¼½¾]|(?:[^\w\s]|_)+")
_ODD_SPACE = "\x1c\x1d\x1e\x1f\x85"

_PIECES = "key long, start long, doc_tokens long, length int, ids binary"


class WordTokenizer:
    """A tokenizer that drops white space; each word is encoded once and remembered.

    Texts that may hold special tokens or odd white space go through the
    tokenizer whole; so do all texts of a tokenizer with other splitting rules.
    """

    def __init__(self, definition: str):
        self._whole = Tokenizer.from_str(definition)
        self._model = self._whole.model
        self._pieces = Remembered(self._piece, CACHED_PIECES)
        self._words = Remembered(self._word, CACHED_WORDS)
        probe = "It's  A_b2½ (x)...y\n\tÉté 'tis we'll--go! Œuvre 10%"
        self._by_word = True
        self._by_word = self.ids(probe) == self._encode(probe)

    def _encode(self, text: str) -> bytes:
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        return np.array([t.id for t in self._model.tokenize(piece)], "<u4").tobytes() if piece.isascii() else self._encode(piece)

    def _word(self, word: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _PIECE.findall(word.lower()))) if _PLAIN.fullmatch(word) else self._encode(word)

    def ids(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not self._by_word or "<|" in text or any(c in text for c in _ODD_SPACE):
            return self._encode(text)
        return b"".join(map(self._words.__getitem__, text.split()))


class Remembered(dict):
    """Values of a function, of which at most ``limit`` are kept."""

    def __init__(self, make: Callable[[str], bytes], limit: int):
        super().__init__()
        self._make, self._limit = make, limit

    def __missing__(self, key: str) -> bytes:
        value = self._make(key)
        if len(self) < self._limit:
            self[key] = value
        return value


def token_pieces(documents: DataFrame, definition: str, length: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids with ``end_id`` after them, cut every ``length`` ids."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(shared.value), np.array([end_id], "<u4").tobytes()
        for part in slices(batches, text):
            rows = []
            for doc, value in zip(part.column(key).to_pylist(), part.column(text).to_pylist(), strict=True):
                ids = tokenizer.ids(value or "") + end
                rows += [(doc, k // 4, len(ids) // 4, min(length, (len(ids) - k) // 4), ids[k : k + 4 * length]) for k in range(0, len(ids), 4 * length)]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=["key", "start", "doc_tokens", "length", "ids"])

    return documents.select(F.col(key).cast("long").alias(key), text).mapInArrow(run, _PIECES)


_made: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task."""
    if hash(definition) not in _made:
        _made.clear()
        _made[hash(definition)] = WordTokenizer(definition)
    return _made[hash(definition)]


def pack(
    documents: DataFrame, definition: str, length: int = 4096, end_id: int = 2, key: str = "doc_id", text: str = "text", seed: int = 1
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens; ``length`` is a power of two.

    ``definition`` is the JSON text of a tokenizer. Returns a row per piece of a
    document: ``key``, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` in the sequence. Null and empty texts are packed as their end id
    alone; repeated rows and null keys are packed like others. Sequence ids are unique but have gaps.
    """
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    pieces = token_pieces(documents, definition, length, end_id, key, text)
    group = F.pmod(F.xxhash64("key", "start", F.lit(seed)), F.lit(groups)).cast("int")
    dealt = pieces.withColumn("group", group).repartition("group").sortWithinPartitions("group", F.desc("length"), "key", "start")
    packed = dealt.mapInArrow(lambda batches: _pack_groups(batches, length), f"{_PIECES}, sequence_id long, offset int")
    return packed.withColumnRenamed("key", key)


def _pack_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Place pieces, which come by group and falling length, into the group's sequences."""
    current, room = None, None
    for batch in batches:
        sequences, offsets = [], []
        for group, size in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist(), strict=True):
            if group != current:
                current, room = group, Tournament(length)
            k, used = room.place(size)
            sequences.append((group << 32) + k)
            offsets.append(used)
        kept = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "group"]
        names = [n for n in batch.schema.names if n != "group"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int32())], names=[*names, "sequence_id", "offset"])


class Tournament:
    """Free room of numbered bins; a parent holds the larger room of its two children."""

    def __init__(self, capacity: int):
        self.capacity, self.leaves = capacity, 1
        self.room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin with room: the bin's number and what it held before."""
        if self.room[1] < size:
            self._double()
        node = 1
        while node < self.leaves:
            node *= 2
            if self.room[node] < size:
                node += 1
        k, used = node - self.leaves, self.capacity - self.room[node]
        self.room[node] -= size
        while node > 1:
            node //= 2
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
        return k, used

    def _double(self) -> None:
        levels, width = [], self.leaves
        while width:
            levels.append(self.room[width : 2 * width] + [self.capacity] * width)
            width //= 2
        self.leaves *= 2
        self.room = [0, self.capacity, *chain.from_iterable(reversed(levels))]
