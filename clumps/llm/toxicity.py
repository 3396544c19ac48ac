"""Toxic passages by maximum-scoring segments of word log-odds.

The tokens are whole words and word beginnings, so that inflected and compound forms share
their stem's evidence. Runs of text without spaces, as some scripts have them, count piece by
piece: one piece from each character on. Beginnings and inner pieces are different tokens, so
that harmless words don't suffer for what they happen to contain. Tokens score their log-odds between toxic and clean training texts,
smoothed by a Dirichlet prior of one half plus their overall frequency. A piece
takes the highest score of its beginnings; pieces without clear evidence share
one slightly negative score. One linear scan finds every
maximal segment of a text. A segment's score is judged against the highest
scores that chance gives in a text of that length (an extreme-value law), and
the evidence of a text's segments is turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from clumps.llm.text import LETTERS, Words, annotate, mixed, slices, words_of

# Labelled texts to fit on, and the most tokens with toxic evidence: more than texts of usual length give.
SAMPLE_ROWS = 20_000
MODEL_TOKENS = 1_000_000

# Bytes of the beginnings that are looked at, besides the whole word.
BEGINNINGS = range(4, 11)

# Words of more bytes are runs without spaces. So are all characters from this first byte on (Chinese, Thai and others).
LONGEST_WORD = 32
_UNSPACED = 0xE0

# Sets the hashes of inner pieces apart.
_INNER = np.uint64(0xD6E8FEB86659FD93)

_PASSAGE = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType())])
TOXICITY = StructType([StructField("score", DoubleType()), StructField("passages", ArrayType(_PASSAGE))])


class ToxicityModel(NamedTuple):
    """Sorted token hashes with their scores, the score of other words, and the calibration."""

    tokens: np.ndarray
    scores: np.ndarray
    other: float
    intercept: float = 0.0
    slope: float = 1.0


def fit_toxicity(sample: DataFrame, text: str = "text", prior: float = 1000.0, least_z: float = 3.0, least_score: float = 1.5) -> ToxicityModel:
    """Fit on a bounded table of ``text`` and ``label`` (1 toxic, 0 clean).

    A text's hash decides whether it counts towards the word scores (four in five) or the
    calibration. A sample without toxic or without clean texts gives a model
    that scores every text with the share of toxic ones.
    """
    part = sample.select(text, "label", (F.pmod(F.xxhash64(text, F.lit(5)), F.lit(5)) > 0).alias("words"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text):
            (words, word), labels = _pieces(words_of(piece.column(text), LETTERS)), piece.column("label").to_numpy()
            rows, hashes = (np.concatenate(x) for x in zip(*_beginnings(words, word), strict=True))
            hashes, toxic = hashes.view(np.int64), (labels[words.texts()] == 1)[rows]
            for label in (True, False):
                values, counts = np.unique(hashes[toxic == label], return_counts=True)
                ones = np.zeros(len(counts), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in ((values, counts, ones) if label else (values, ones, counts))], names=["token", "toxic", "clean"])

    counts = part.where("words").mapInArrow(counted, "token long, toxic long, clean long")
    counts = counts.groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    n1, n0, distinct = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first())
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    if n1 and n0:
        expected = 0.5 + (F.col("toxic") + F.col("clean")) * (prior / (n1 + n0))
        all_expected = prior + 0.5 * distinct
        y1, y0 = F.col("toxic") + expected, F.col("clean") + expected
        odds = F.log(y1 / (n1 + all_expected - y1)) - F.log(y0 / (n0 + all_expected - y0))
        evidence = counts.select("token", "toxic", "clean", odds.alias("score"), (odds / F.sqrt(1 / y1 + 1 / y0)).alias("z"))
        rows = evidence.where((F.col("z") >= least_z) & (F.col("score") >= least_score)).orderBy(F.desc("z"), "token").limit(MODEL_TOKENS).collect()
        rows.sort(key=lambda r: r["token"] % (1 << 64))
        s1, s0 = (sum(r[c] for r in rows) for c in ("toxic", "clean"))
        other = np.log((n1 - s1 + 1) / (n1 + 2)) - np.log((n0 - s0 + 1) / (n0 + 2))
        model = ToxicityModel(np.array([r["token"] for r in rows], np.int64).view(np.uint64), np.array([r["score"] for r in rows]), min(float(other), -1e-4))
    counts.unpersist()
    held = annotate(part.where("not words"), "strength", DoubleType(), lambda p: [_strength(n, s) for n, s, _ in _segments(p.column(text), model)], text)
    rows = held.groupBy("strength").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect()
    x, toxic, n = (np.array([float(r[c]) for r in rows]) for c in ("strength", "toxic", "n"))
    return model._replace(**dict(zip(("intercept", "slope"), _logistic(x, toxic, n), strict=True)))


def _pieces(words: Words) -> tuple[Words, np.ndarray]:
    """Words, each run without spaces also from each of its later characters on; and the word of each piece."""
    size, lead = words.ends - words.starts, words.data
    unspaced = np.concatenate([[0], np.cumsum(lead >= _UNSPACED)])
    count = np.where((size > LONGEST_WORD) | (unspaced[words.ends] > unspaced[words.starts]), size, 1)
    word = np.repeat(np.arange(len(size)), count)
    skipped = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)
    starts = words.starts[word] + skipped
    # Bytes 128 to 191 continue a character.
    later = (lead[starts] >= _UNSPACED) | ((size[word] > LONGEST_WORD) & (lead[starts] >> 6 != 2))
    taken = (skipped == 0) | later
    word, starts = word[taken], starts[taken]
    return words._replace(starts=starts, ends=words.ends[word], first=np.searchsorted(word, words.first)), word


def _beginnings(pieces: Words, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of beginning: the pieces that have it, and its hashes; at last those of longer whole words."""
    hashed, size = pieces.range_hashes(), pieces.ends - pieces.starts
    later = np.diff(word, prepend=-1) == 0
    inner = np.where(later, _INNER, np.uint64(0))
    for length in BEGINNINGS:
        rows = np.flatnonzero(size >= length if length > BEGINNINGS[0] else size > 0)
        yield rows, mixed(hashed(pieces.starts[rows], pieces.starts[rows] + np.minimum(size[rows], length)) ^ inner[rows])
    rows = np.flatnonzero((size > BEGINNINGS[-1]) & ~later)
    yield rows, mixed(hashed(pieces.starts[rows], pieces.ends[rows]))


def _logistic(x: np.ndarray, hits: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton steps with a weak ridge."""
    design, b = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(design @ b, -30, 30)))
        slope = design.T @ (hits - n * p) - 0.01 * b
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
        b += np.clip(step, -2, 2)
    return float(b[0]), float(b[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Documents with the struct column ``name``: ``score`` (0 to 1) and significant ``passages``.

    Passages are word positions (end exclusive; one word may be a run without spaces) of maximal segments that
    chance would give in less than one in twenty texts of that length, with their log-odds. Null and
    empty texts have none and get the score of a text without evidence. An
    existing column called ``name`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(part: pa.RecordBatch) -> list[dict]:
        m, result = shared.value, []
        for n, segments, word in _segments(part.column(text), m):
            x = m.intercept + m.slope * _strength(n, segments)
            found = [{"start": int(word[a]), "end": int(word[b - 1]) + 1, "score": s} for a, b, s in segments if s > np.log(20 * n)]
            result.append({"score": float(1 / (1 + np.exp(-np.clip(x, -30, 30)))), "passages": found})
        return result

    return annotate(documents, name, TOXICITY, scored, text)


def _strength(n: int, segments: list[tuple[int, int, float]]) -> float:
    """Evidence of a text of ``n`` pieces: the score of its segments beyond what chance gives.

    With log-odds as scores, the highest segment of ``n`` clean pieces exceeds s
    with probability 1 - exp(-n exp(-s)); minus its logarithm is added up over the segments.
    """
    return round(float(sum(-np.log(-np.expm1(-n * np.exp(-min(s, 30.0)))) for _, _, s in segments)), 2)


def _segments(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]], np.ndarray]]:
    """For each text its number of pieces, its maximal scoring segments, and the word that each piece belongs to."""
    words = words_of(texts, LETTERS)
    pieces, word = _pieces(words)
    best = np.zeros(len(word))
    for rows, hashes in _beginnings(pieces, word) if len(model.tokens) else ():
        at = np.minimum(np.searchsorted(model.tokens, hashes), len(model.tokens) - 1)
        known = model.tokens[at] == hashes
        best[rows[known]] = np.maximum(best[rows[known]], model.scores[at[known]])
    marked = np.flatnonzero(best)
    scores, ends = best[marked].tolist(), np.searchsorted(marked, pieces.first)
    for doc, (begin, end) in enumerate(zip(pieces.first[:-1].tolist(), pieces.first[1:].tolist())):
        rows = range(ends[doc], ends[doc + 1])
        yield end - begin, maximal_segments([(int(marked[k]) - begin, scores[k]) for k in rows], model.other), word[begin:end] - words.first[doc]


def maximal_segments(marked: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a sequence, in linear time.

    ``marked`` has the positions with positive scores, in order; every other
    position scores ``other``, which is negative. Each candidate keeps the sum before it and
    up to its end; a new one absorbs the earlier ones that it extends with gain.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum up to the end
    total, last = 0.0, 0
    for position, score in marked:
        total += (position - last) * other
        start, before, total, last = position, total, total + score, position + 1
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            start, before = found[k][0], found[k][2]
            del found[k:]
        found.append((start, last, before, total))
    return [(a, b, up_to - before) for a, b, before, up_to in found]
