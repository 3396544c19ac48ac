"""A class-based bigram language model over a whole corpus.

The most frequent words get their class by exchange clustering: each word moves to the
class that raises the likelihood of the text most. Every other counted word then gets its best
class from the contexts it was seen in, which are counted on the cluster. A word's probability is
that of its class in its context, times its own share of the class. The context is
the class of the word before, or its shape if that is not among the most frequent words. Part of each
less frequent word's count is set aside for unseen words of its shape.

The model that workers hold has a fixed size. Counts and classes of rare words stay in a
distributed table that texts are joined with, so vocabularies of any size are
counted and scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clumps.llm.text import NON_SPACE, Words, mixed, slices, words_of
from clumps.session import reliable_checkpoint

# Words whose counts every worker holds, and those of them that are exchanged between classes.
COMMON_WORDS = 65_536
CLUSTERED_WORDS = 4_096
CLASSES = 64

# Taken off the count of each word that is not exchanged, in favour of unseen words; weight of the class frequencies in transitions.
DISCOUNT = 0.75
SMOOTHING = 50.0

_FLUSH = 1 << 22

# A word's shape: what it ends with, whether it is long, and whether it leaves ASCII.
_ENDINGS = np.zeros(256, np.uint64)
for _rank, _bytes in enumerate((b"0123456789", b".", b",", b"!", b"?:;", b"*", b"&", b"$", b"%", b"#", b"|\"'()[]{}<>/\\-+=_~^@`"), 1):
    _ENDINGS[list(_bytes)] = _rank
SHAPES = 64


def word_keys(words: Words) -> np.ndarray:
    """A 64-bit key per word: its hash, with its shape in the last six bits."""
    wide = np.concatenate([[0], np.cumsum(words.data >= 128)])
    long, beyond = words.ends - words.starts > 8, wide[words.ends] > wide[words.starts]
    shapes = _ENDINGS[words.data[words.ends - 1]] * np.uint64(4) + long * np.uint64(2) + beyond.astype(np.uint64)
    return (words.hashes() & ~np.uint64(SHAPES - 1)) | shapes


class ClassModel(NamedTuple):
    """What workers hold: sorted keys of the common words with their counts, clusters and classes, and class tables.

    ``clusters`` has -1 for words that were not exchanged: their shape is the context of what follows.
    Contexts and classes are the clusters, then the shapes, then the end of a text. As classes, shapes are those of unseen words.
    """

    keys: np.ndarray
    counts: np.ndarray
    clusters: np.ndarray
    n_clusters: int
    classes: np.ndarray
    class_counts: np.ndarray
    transitions: np.ndarray

    @property
    def end(self) -> int:
        return self.n_clusters + SHAPES

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word its place among the common ones (-1: none), and the context it gives."""
        places, contexts = np.full(len(keys), -1), self.n_clusters + (keys & np.uint64(SHAPES - 1)).astype(np.int64)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            common = np.flatnonzero(self.keys[at] == keys)
            places[common] = at[common]
            clustered = common[self.clusters[at[common]] >= 0]
            contexts[clustered] = self.clusters[at[clustered]]
        return places, contexts


def _with_ends(values: np.ndarray, words: Words, end: int) -> np.ndarray:
    """One value per word, with ``end`` before the first text and after every text."""
    return np.insert(values, np.concatenate([[0], words.first[1:]]), end)


def _counted(values: Callable[[pa.RecordBatch], np.ndarray], text: str, name: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A map that counts 64-bit values, with partial sums for every few million."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([*waiting, np.zeros(0, np.int64)]), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=[name, "n"])

        for part in slices(batches, text):
            waiting.append(values(part).view(np.int64))
            if sum(map(len, waiting)) >= _FLUSH:
                yield flush()
        yield flush()

    return run


class LanguageModel(NamedTuple):
    """The workers' model, all other words (word, count, class), and totals over the training texts."""

    classes: ClassModel
    rare: DataFrame
    texts: int
    tokens: int
    distinct: int


def fit_language_model(documents: DataFrame, text: str = "text", rounds: int = 5) -> LanguageModel:
    """Count all words of ``documents`` and give each a class.

    Words have A-Z lower-cased and end at ASCII white space; each text is
    followed by an end, which counts as a token. Null texts are empty. Without documents every
    text is made of unseen words.
    """
    texts = documents.select(text)
    counts = texts.mapInArrow(_counted(lambda p: word_keys(words_of(p.column(text), NON_SPACE)), text, "word"), "word long, n long")
    counts = reliable_checkpoint(counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_texts = texts.count()

    size = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.min("n").alias("least"), F.sum("n").alias("n")).collect()
    least, held = 1 << 62, 0
    for step in sorted(steps, key=lambda s: -s["size"]):
        held += step["words"]
        if held > COMMON_WORDS:
            break
        least = step["least"]
    common = counts.where(F.col("n") >= least).toPandas()
    keys, n = common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)
    keys, n = keys[np.argsort(keys)], n[np.argsort(keys)]
    top = np.lexsort((keys, -n))[:CLUSTERED_WORDS]
    clusters = np.full(len(keys), -1)
    clusters[top] = np.arange(len(top))
    singles = ClassModel(keys, n, clusters, len(top), *[np.zeros(0)] * 3)  # one class per clustered word
    shared, kinds = documents.sparkSession.sparkContext.broadcast(singles), singles.end + 1

    def pairs(part: pa.RecordBatch) -> np.ndarray:
        words = words_of(part.column(text), NON_SPACE)
        chain = _with_ends(shared.value.look_up(word_keys(words))[1], words, shared.value.end)
        return chain[:-1] * kinds + chain[1:]

    table = texts.mapInArrow(_counted(pairs, text, "pair"), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = reliable_checkpoint(table.select(F.expr(f"int(pair div {kinds})").alias("a"), (F.col("pair") % kinds).cast("int").alias("b"), "n"))
    assigned = np.concatenate([np.arange(len(top)) % CLASSES, CLASSES + np.arange(SHAPES + 1)])
    for _ in range(rounds):
        moved = _exchanged(*_contexts(table, assigned), assigned, len(top))
        if np.array_equal(moved, assigned):
            break
        assigned = moved
    clusters = clusters.copy()
    clusters[top] = assigned[: len(top)]
    joint = _by_class(_contexts(table, assigned)[0], assigned)
    # These columns counted words that were not exchanged; they now get classes of their own.
    joint[:, CLASSES:-1] = 0
    others = _classified(texts, text, ClassModel(keys, n, clusters, CLASSES, *[np.zeros(0)] * 3), joint)
    kept = F.struct(F.col("class"), (F.col("c.n") * (1 - DISCOUNT / F.col("count"))).alias("n"))
    unseen = F.struct((CLASSES + F.col("word").bitwiseAND(SHAPES - 1)).cast("int").alias("class"), (F.col("c.n") * DISCOUNT / F.col("count")).alias("n"))
    seen = others.select("word", "count", "class", F.explode("contexts").alias("c")).select("c.context", F.inline(F.array(kept, unseen)))
    for context, kind, count in seen.groupBy("context", "class").agg(F.sum("n")).collect():
        joint[context, kind] += count
    class_counts = joint.sum(axis=0)
    prior = (class_counts + 1) / (class_counts.sum() + len(class_counts))
    transitions = np.log10((joint + SMOOTHING * prior) / (joint.sum(axis=1, keepdims=True) + SMOOTHING))

    classes = clusters.copy()
    frequent = others.where(F.col("count") >= least).select("word", "class").toPandas()
    classes[np.searchsorted(keys, frequent["word"].to_numpy(np.int64).view(np.uint64))] = frequent["class"]
    model = ClassModel(keys, n, clusters, CLASSES, classes, class_counts, transitions)
    tokens, distinct = sum(s["n"] for s in steps) + n_texts, sum(s["words"] for s in steps) + (n_texts > 0)
    return LanguageModel(model, others.where(F.col("count") < least).select("word", "count", "class"), n_texts, tokens, distinct)


def _classified(texts: DataFrame, text: str, model: ClassModel, joint: np.ndarray) -> DataFrame:
    """All words that were not exchanged: word, count, contexts (how often each came before) and the likeliest class."""
    shared, model_end = texts.sparkSession.sparkContext.broadcast(model), model.end
    totals = joint.sum(axis=0)[:CLASSES]
    prior = (totals + 1) / (totals.sum() + CLASSES)
    fit = np.log((joint[:, :CLASSES] + SMOOTHING * prior) / (joint.sum(axis=1, keepdims=True) + SMOOTHING)) - np.log(totals + 1)

    def before(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            words = words_of(part.column(text), NON_SPACE)
            keys = word_keys(words)
            contexts = shared.value.look_up(keys)[1]
            after_ends = np.arange(len(keys)) + words.texts()
            rows = np.flatnonzero(contexts >= CLASSES)
            found = _with_ends(contexts, words, model_end)[after_ends[rows]]
            yield pa.RecordBatch.from_arrays([pa.array(keys[rows].view(np.int64)), pa.array(found, pa.int32())], names=["word", "context"])

    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("contexts")
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            seen = lists.flatten()
            gain = np.zeros((len(lists), CLASSES))
            np.add.at(gain, row, fit[seen.field("context").to_numpy()] * seen.field("n").to_numpy()[:, None])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(gain.argmax(axis=1), pa.int32())], names=[*batch.schema.names, "class"])

    counts = texts.mapInArrow(before, "word long, context int").groupBy("word", "context").agg(F.count("*").alias("n"))
    words = counts.groupBy("word").agg(F.sum("n").alias("count"), F.collect_list(F.struct("context", "n")).alias("contexts"))
    return reliable_checkpoint(words.mapInArrow(chosen, "word long, count long, contexts array<struct<context:int,n:bigint>>, class int"))


def _contexts(pairs: DataFrame, assigned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how often each class comes before it and after it."""
    spark, n = pairs.sparkSession, int(assigned.max()) + 1
    classes = F.broadcast(spark.createDataFrame([(i, int(c)) for i, c in enumerate(assigned)], "id int, class int"))
    result = []
    for word, other in (("b", "a"), ("a", "b")):
        rows = pairs.join(classes, pairs[other] == classes["id"]).groupBy(F.col(word).alias("word"), "class").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros((len(assigned), n))
        counts[rows["word"].to_numpy(int), rows["class"].to_numpy(int)] = rows["n"]
        result.append(counts)
    return result[0], result[1]


def _by_class(before: np.ndarray, assigned: np.ndarray) -> np.ndarray:
    """Class bigram counts: rows are the class before."""
    joint = np.zeros((before.shape[1], before.shape[1]))
    np.add.at(joint.T, assigned, before)
    return joint


def _exchanged(before: np.ndarray, after: np.ndarray, assigned: np.ndarray, n_words: int) -> np.ndarray:
    """Each clustered word in turn moves to the class with the highest likelihood, given where the others are."""
    joint, assigned = _by_class(before, assigned), assigned.copy()
    f = lambda x: x * np.log(np.maximum(x, 1e-9))
    for word in range(n_words):
        left, right, own = before[word], after[word], assigned[word]
        joint[:, own] -= left
        joint[own] -= right
        np.maximum(joint, 0, out=joint)
        columns, rows = joint[:, :CLASSES], joint[:CLASSES]
        gain = (f(columns + left[:, None]) - f(columns)).sum(axis=0) + (f(rows + right) - f(rows)).sum(axis=1)
        ends, starts = columns.sum(axis=0), rows.sum(axis=1)
        gain -= f(ends + left.sum()) - f(ends) + f(starts + right.sum()) - f(starts)
        own = int(np.argmax(gain))
        joint[:, own] += left
        joint[own] += right
        assigned[word] = own
    return assigned


_SCORED = "row long, word long, context int, n long, key long, known double, base double, score double"


def score_texts(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts: key, n_tokens, n_known, base_score and score.

    ``n_known`` counts tokens that the training texts have. ``base_score`` is that of single
    words with add-one smoothing, ``score`` that of the class model. An
    unseen word counts as the one unseen word of its shape. A null text is only its end;
    repeated rows and rows without a key each get a result.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model.classes)
    end_count, total = model.texts, float(np.log10(model.tokens + model.distinct + 1))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        share = np.log10(np.maximum(np.where(m.clusters >= 0, m.counts, m.counts - DISCOUNT), DISCOUNT / 4)) - np.log10(np.maximum(m.class_counts[m.classes], 1))
        for part in slices(batches, text):
            words, n_texts = words_of(part.column(text), NON_SPACE), part.num_rows
            keys, owner, n_words = word_keys(words), words.texts(), np.diff(words.first)
            places, contexts = m.look_up(keys)
            chain, common = _with_ends(contexts, words, m.end), np.flatnonzero(places >= 0)
            before, at = chain[np.arange(len(keys)) + owner], places[common]
            per_text = lambda values: np.bincount(owner[common], values, n_texts).astype(float)
            score = per_text(m.transitions[before[common], m.classes[at]] + share[at]) + m.transitions[chain[words.first[1:] + np.arange(n_texts)], m.end]
            base = per_text(np.log10(m.counts[at] + 1)) + np.log10(end_count + 1) - total * (n_words + 1)
            rows = part.column("row").to_numpy()
            spread = (mixed(rows.view(np.uint64)) | np.uint64(SHAPES - 1)).view(np.int64)  # no word has the last shape
            yield _batch(rows, spread, np.zeros(n_texts, np.int32), n_words + 1, part.column("key"), per_text(np.ones(len(common))) + (end_count > 0), base, score)
            rare = np.flatnonzero(places < 0)
            if len(rare):
                empty = (pa.nulls(len(rare), t) for t in (pa.int64(), *[pa.float64()] * 3))
                yield _batch(rows[owner[rare]], keys[rare].view(np.int64), before[rare].astype(np.int32), np.ones(len(rare), np.int64), *empty)

    m = model.classes
    steps = [(a, b, float(m.transitions[a, b]), float(np.log10(max(m.class_counts[b], 1)))) for a, b in np.ndindex(m.transitions.shape)]
    steps = F.broadcast(spark.createDataFrame(steps, "context int, class int, step double, whole double"))
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), text)
    rows = numbered.mapInArrow(scored, _SCORED).join(model.rare, "word", "left")
    shape = (CLASSES + F.col("word").bitwiseAND(SHAPES - 1)).cast("int")
    rows = rows.withColumn("class", F.coalesce("class", shape)).join(steps, ["context", "class"], "left")
    n, count = F.col("n"), F.col("count")
    rare_score = F.col("step") + F.when(count.isNull(), 0.0).otherwise(F.log10(count - DISCOUNT) - F.col("whole"))
    rows = rows.select(
        "row",
        "key",
        F.when(F.col("known").isNotNull(), n).alias("n_tokens"),
        F.coalesce("known", F.when(count.isNull(), 0.0).otherwise(n)).alias("known"),
        F.coalesce("base", n * F.log10(F.coalesce(count, F.lit(0)) + 1)).alias("base"),
        F.coalesce("score", rare_score).alias("score"),
    )
    return rows.groupBy("row").agg(
        F.max("key").alias(key),
        F.max("n_tokens").alias("n_tokens"),
        F.sum("known").cast("long").alias("n_known"),
        F.sum("base").alias("base_score"),
        F.sum("score").alias("score"),
    ).drop("row")


def _batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=[f.split()[0] for f in _SCORED.split(", ")])
