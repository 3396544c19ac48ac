"""Session-level helpers: scratch storage, bounded broadcasts and persistence.

The library never creates a session; callers pass theirs. Intermediate
tables that must survive executor loss are written below the folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is absent
and the session runs in local mode does the library pick a scratch folder
of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size of a side that is broadcast to every executor.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="clumps-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one written table."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sized_checkpoint(df: DataFrame) -> DataFrame:
    """Like ``reliable_checkpoint``, for tables that a loop derives from one another by joins.

    A checkpointed table keeps the optimizer's size estimate, which for a join is the product of both sides. In a
    loop the digits of this number multiply per round, until the driver has no time or memory for anything
    else. A table read back from files has the size of its files.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def persist(df: DataFrame) -> DataFrame:
    """Cache a table that an iterative fit reads many times (spills to disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a DataFrame's optimized plan (no job is run)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its estimated size is at most ``max_bytes``.

    The estimate comes from the optimizer (file sizes, row counts of local
    tables, aggregate bounds) and costs no job. Anything larger, or of
    unknown size, is left as a regular join: adaptive execution then picks a
    broadcast at runtime only if the real shuffled size turns out small.
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def broadcast_rows(df: DataFrame, rows: int, row_bytes: int = 64, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast a table built on the driver whose row count is known exactly."""
    return F.broadcast(df) if rows * row_bytes <= max_bytes else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a model-sized table to the driver, refusing anything larger."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; too large to collect")
    return rows
