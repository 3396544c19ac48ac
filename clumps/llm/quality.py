"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text falls into a bin, and every bin has a learned value; a
few pairs of features have a table of their own. The tables are sums of
shallow trees, boosted feature by feature in cycles. A text's score is the sum
of the table entries it falls into, so scoring is additions only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType

from clumps.llm.text import ALPHANUMERIC, annotate, mixed, utf8, words_of

# Labelled texts to fit on.
SAMPLE_ROWS = 20_000

_CHARACTERS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r",
    "newline": b"\n",
    "stop": b".,;:?",
    "symbol": b"#$%&*+=@^~\\_`",
    "mark": b"!|<>{}[]()/\"'-",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = ("bytes", "words", "word_bytes", "distinct_words", "distinct_pairs", "repeated_next", *_CHARACTERS)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: sizes as logarithms, the rest as shares; zeros for an empty text."""
    data, offsets = utf8(texts)
    words = words_of(texts, ALPHANUMERIC)
    size, count = np.diff(offsets), np.diff(words.first)
    owner, hashes = words.texts(), words.hashes()
    per_text = lambda rows: np.bincount(rows, minlength=len(size))
    salted = hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    same = owner[1:] == owner[:-1]
    pairs = mixed(hashes[:-1] + np.uint64(3) * salted[1:])[same]
    first = lambda values: np.unique(values, return_index=True)[1]
    columns = [
        np.log1p(size),
        np.log1p(count),
        per_text_sum(words.ends - words.starts, words.first) / np.maximum(count, 1),
        per_text(owner[first(salted)]) / np.maximum(count, 1),
        per_text(owner[1:][same][first(pairs)]) / np.maximum(count - 1, 1),
        per_text(owner[1:][same & (hashes[1:] == hashes[:-1])]) / np.maximum(count - 1, 1),
    ]
    for kind in _CHARACTERS.values():
        table = np.zeros(256, bool)
        table[list(kind)] = True
        columns.append(per_text_sum(table[data], offsets) / np.maximum(size, 1))
    return np.stack(columns, axis=1)


def per_text_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


class AdditiveModel(NamedTuple):
    """``tables[f]`` has a value per bin of feature f; ``pair_tables`` one per pair of coarser bins."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = [np.searchsorted(c, x, "right") for c, x in zip(self.cuts, rows.T, strict=True)]
        total = self.intercept + sum(t[b] for t, b in zip(self.tables, bins, strict=True))
        total = total + sum(t[bins[i], bins[j]] for t, (i, j) in zip(self.pair_tables, self.pairs, strict=True))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(rows: np.ndarray, labels: np.ndarray, rounds: int = 250, rate: float = 0.1, bins: int = 32, n_pairs: int = 6) -> AdditiveModel:
    """Boost shallow trees in cycles: first every feature alone, then the pairs that explain most of the rest.

    Without rows every score is one half; with one kind of label it is close to that label.
    """
    hits, n = float(labels.sum()), len(labels)
    intercept = float(np.log((hits + 0.5) / (n - hits + 0.5)))
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for x in rows.T]
    binned = [np.searchsorted(c, x, "right") for c, x in zip(cuts, rows.T, strict=True)]
    tables = [np.zeros(len(c) + 1) for c in cuts]
    total = np.full(n, intercept)

    def sums(where: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return np.bincount(where, labels - p, size).reshape(shape), np.bincount(where, p * (1 - p), size).reshape(shape)

    for _ in range(rounds if n else 0):
        for where, table in zip(binned, tables, strict=True):
            step = rate * _tree(*sums(where, table.shape))
            table += step
            total += step[where]
    shapes = {(i, j): (len(tables[i]), len(tables[j])) for i in range(len(tables)) for j in range(i)}
    cells = {(i, j): binned[i] * shape[1] + binned[j] for (i, j), shape in shapes.items()}
    gains = {pair: _pair_tree(*sums(cells[pair], shape))[1] for pair, shape in shapes.items()} if n else {}
    pairs = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    pair_tables = [np.zeros(shapes[p]) for p in pairs]
    for _ in range(rounds // 2):
        for pair, table in zip(pairs, pair_tables, strict=True):
            step = rate * _pair_tree(*sums(cells[pair], table.shape))[0]
            table += step
            total += step.ravel()[cells[pair]]
    return AdditiveModel(intercept, cuts, tables, pairs, pair_tables)


_RIDGE = 5.0


def _cut(slope: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The border between bins that parts them best, and the gain."""
    left, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right, right_w = slope.sum() - left, weight.sum() - left_w
    gain = left**2 / (left_w + _RIDGE) + right**2 / (right_w + _RIDGE) - slope.sum() ** 2 / (weight.sum() + _RIDGE)
    return (int(np.argmax(gain)) + 1, float(gain.max())) if len(gain) else (0, 0.0)


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of up to four leaves over neighbouring bins, as a value per bin."""
    middle, _ = _cut(slope, weight)
    value = np.zeros(len(slope))
    for a, b in ((0, middle), (middle, len(slope))):
        inner = a + _cut(slope[a:b], weight[a:b])[0]
        for c, d in ((a, inner), (inner, b)):
            value[c:d] = slope[c:d].sum() / (weight[c:d].sum() + _RIDGE)
    return value


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """One cut along the first feature and one along the second on either side: values and gain."""
    middle, _ = _cut(slope.sum(axis=1), weight.sum(axis=1))
    value, gain = np.zeros(slope.shape), 0.0
    for rows in (slice(0, middle), slice(middle, None)):
        s, w = slope[rows].sum(axis=0), weight[rows].sum(axis=0)
        inner, _ = _cut(s, w)
        for columns in (slice(0, inner), slice(inner, None)):
            value[rows, columns] = s[columns].sum() / (w[columns].sum() + _RIDGE)
            gain += s[columns].sum() ** 2 / (w[columns].sum() + _RIDGE)
    return value, float(gain)


def fit_quality(sample: DataFrame, text: str = "text") -> AdditiveModel:
    """Fit on a bounded table of ``text`` and ``label`` (0 or 1); features are computed on the cluster."""
    made = annotate(sample.select("label", text), "features", ArrayType(DoubleType()), lambda p: text_features(p.column(text)).tolist(), text)
    rows = made.select("features", "label").toPandas()
    return fit_additive(np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES)), rows["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: AdditiveModel, text: str = "text", name: str = "quality") -> DataFrame:
    """Documents with their quality (0 to 1) in the column ``name``, which is replaced if present.

    Null and empty texts are scored like any other, as texts of size zero.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return annotate(documents, name, DoubleType(), lambda p: pa.array(shared.value.predict(text_features(p.column(text)))), text)
