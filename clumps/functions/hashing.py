"""Reproducible hash sampling.

A row is kept when the first 8 hex digits of ``md5('<seed>:<key>')``,
read as an unsigned 32-bit integer, fall below ``fraction * 2^32``.
The decision depends only on the key, never on partitioning or on the
order rows arrive in, and a larger fraction keeps a superset. The same
value also orders rows for deterministic k-means starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 4294967296.0  # 2^32: number of values of the 8-hex-digit prefix


def hash_value(seed: int, *keys) -> Column:
    """First 8 hex digits of md5('<seed>:<k1>:<k2>...') as a bigint in [0, 2^32)."""
    parts: list[Column] = [F.lit(str(int(seed)))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append((k if isinstance(k, Column) else F.col(k)).cast("string"))
    text = F.concat(*parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def sample_predicate(fraction: float, seed: int, keys: Sequence = ("point_id",)) -> Column:
    """True for rows in the Bernoulli hash sample of the given fraction."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return hash_value(seed, *keys).cast("double") < F.lit(float(fraction) * HASH_RANGE)
