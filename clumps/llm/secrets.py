"""Secrets in texts: known forms, and strings that look randomly generated.

Everything here is column expressions. Known forms are regular expressions.
Other long strings of an encoding's alphabet are tested for randomness: are its characters used
evenly, do high and low characters alternate as often as by chance, and are
neighbours uncorrelated? The three results are combined, and a false-discovery
rule, applied to strings of similar length together, decides which strings are shown not to be
random. The others are reported.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "random")

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# By encoding: what its strings look like, and its alphabet in order.
ENCODINGS = {
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", _DIGITS + "abcdef"),
    "base32": ("^[A-Z2-7]+$", _UPPER + "234567"),
    "base64": ("^", _UPPER + _LOWER + _DIGITS + "+/_-"),
}
_CANDIDATE = "[A-Za-z0-9+/_-]{20,}"

# Strings up to these lengths are judged together.
LENGTH_BANDS = (31, 63, 127, 1 << 30)


def spans_of(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), in code points, end exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        return F.struct(end.alias("at"), F.array_append(state["found"], F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))).alias("found"))

    pairs = F.zip_with(matches, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    found = F.aggregate(F.slice(pairs, 1, F.size(matches)), start, step, lambda state: state["found"])
    return F.when(F.size(matches) > 0, found).otherwise(start["found"])


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by its logistic approximation."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _sum_of_squares(characters: Column) -> Column:
    """Over all different characters, the sum of their squared counts."""
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("seen"), F.lit(0.0).alias("total"))

    def step(state: Column, character: Column) -> Column:
        seen = F.when(character == state["last"], state["seen"] + 1).otherwise(1.0)
        return F.struct(character.alias("last"), seen.alias("seen"), (state["total"] + 2 * seen - 1).alias("total"))

    return F.aggregate(F.array_sort(characters), start, step, lambda state: state["total"])


def _not_random(value: Column, alphabet: str) -> Column:
    """Combined p-value of the three tests for one alphabet; small if the string is not random."""
    n = F.length(value).cast("double")
    value = F.lower(value) if alphabet.endswith("abcdef") else value
    uneven = F.greatest(F.lit(0.0), _sum_of_squares(F.split(value, "")) * len(alphabet) / n - n)
    df = len(alphabet) - 1
    uniform = _tail((F.pow(uneven / df, 1 / 3) - (1 - 2 / (9 * df))) / np.sqrt(2 / (9 * df)))

    half = len(alphabet) // 2
    bits = F.translate(value, alphabet, "0" * half + "1" * (len(alphabet) - half))
    high = F.length(F.replace(bits, F.lit("0"), F.lit("")))
    changes = n - F.length(F.replace(bits, F.lit("01"), F.lit("0"))) + n - F.length(F.replace(bits, F.lit("10"), F.lit("1")))
    mean = 2 * high * (n - high) / n
    deviation = F.sqrt(F.greatest(F.lit(0.25), mean * (mean - 1) / (n - 1)))
    runs = 2 * _tail(F.abs(changes - mean) / deviation)

    middle = (len(alphabet) + 1) / 2
    codes = F.transform(F.split(value, ""), lambda c: F.call_function("instr", F.lit(alphabet), c) - middle)
    total = lambda items: F.aggregate(items, F.lit(0.0), lambda a, x: a + x)
    products = F.zip_with(codes, F.slice(codes, 2, F.length(value)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    correlation = total(products) / F.greatest(F.lit(1.0), total(F.transform(codes, lambda x: x * x)))
    serial = 2 * _tail(F.abs(correlation) * F.sqrt(n))

    x = -F.log(uniform) - F.log(runs) - F.log(serial)
    return F.greatest(F.lit(1e-30), F.exp(-x) * (1 + x + x * x / 2))


def _candidates(text: Column) -> Column:
    """Long strings of an encoding's alphabet with their length band and log p-value."""

    def judged(span: Column) -> Column:
        p = reduce(lambda other, e: F.when(span["value"].rlike(e[0]), _not_random(span["value"], e[1])).otherwise(other), reversed(list(ENCODINGS.values())), F.lit(1.0))
        band = F.size(F.filter(F.array(*map(F.lit, LENGTH_BANDS)), lambda limit: limit < F.length(span["value"])))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), band.alias("band"), F.floor(-4 * F.log(p)).cast("int").alias("evidence"))

    return F.transform(spans_of(text, _CANDIDATE), judged)


def random_limits(documents: DataFrame, text: str = "text", rate: float = 0.05) -> list[int]:
    """For each length band the evidence from which strings count as not random.

    Of the random strings, at most a share ``rate`` of all that are ruled out
    may be ruled out wrongly (Benjamini-Hochberg over all strings of the band).
    """
    found = documents.select(F.explode(_candidates(F.col(text))).alias("c")).groupBy("c.band", "c.evidence").count().collect()
    limits = []
    for band in range(len(LENGTH_BANDS)):
        rows = sorted(((r["evidence"], r["count"]) for r in found if r["band"] == band), reverse=True)
        total, ruled_out, limit = sum(n for _, n in rows), 0, 1 << 30
        for evidence, n in rows:
            ruled_out += n
            if np.exp(-evidence / 4) * total <= rate * ruled_out:
                limit = evidence
        limits.append(limit)
    return limits


def find_secrets(documents: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """Documents with an array column ``name`` of (start, rank, end, kind), in order.

    ``start`` and ``end`` are code points, end exclusive. Kinds, by rank: ``assign`` (a value of 12 or more characters
    given to a password, secret, token or key), ``access`` (access key ids), ``hex`` (16 or more
    hex digits) and ``random`` (other strings not shown to be ordinary, outside of the spans above). Null and empty texts
    have none. An existing column called ``name`` is replaced.
    """
    limits = F.array(*map(F.lit, random_limits(documents, text)))
    column = F.coalesce(F.col(text), F.lit(""))
    plain = lambda kind, spans: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    assigned = F.filter(spans_of(column, ASSIGNED), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= 12)
    known = F.concat(plain("assign", assigned), plain("access", spans_of(column, "AKIA[A-Z0-9]{14,}")), plain("hex", spans_of(column, "[0-9a-f]{16,}")))
    looks_random = F.filter(_candidates(column), lambda c: c["evidence"] < F.get(limits, c["band"]))
    marked = documents.withColumn(name, known)
    apart = F.filter(looks_random, lambda c: ~F.exists(F.col(name), lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    return marked.withColumn(name, F.array_sort(F.concat(F.col(name), plain("random", apart))))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of each secret; overlapping ones become a single mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.when(span["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), added.alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)
