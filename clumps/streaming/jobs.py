"""Structured Streaming jobs over arriving points, tags and point-file lines.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, and returns the running ``StreamingQuery``. Exactly-once output
comes from Spark's checkpointed offsets plus sinks that are idempotent per
micro-batch:

* append-only results go to the Parquet file sink, which commits each
  batch once through its metadata log;
* running centroids, a row per centre, are written whole per batch by
  ``foreachBatch`` into ``epoch=<batch id>`` folders, so a replayed batch
  overwrites exactly its own output. Readers take the newest epoch;
* current tables (tags, hourly loads, lines of point files) are upserted. Rows lie in
  buckets by the hash of their key. A batch merges with the stored rows of
  the buckets it touches and writes these buckets as its own version, so a replayed
  batch again overwrites only its own output. Readers take each bucket's newest
  version; older versions are never read again and may expire in storage.

De-duplication of repeated points is stateful (``dropDuplicates`` on the
key); at scale, configure the RocksDB state store provider so the state
spills to local disk and is snapshotted to the checkpoint. Upserted tables
need no state: the table itself remembers what has arrived.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clumps.operators.assign import nearest_literal
from clumps.sources import point_files as pf
from clumps.sources.tables import read_table, usable

XY = ("x", "y")
# Parts of a current table that are rewritten independently.
BUCKETS = 16
# Size of the files that a batch reads together.
BATCH_BYTES = 512 * 1024 * 1024


def stream_table(spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table's Parquet files in ``folder`` read as a stream (``<name>.parquet`` or ``<name>/``).

    A batch takes all waiting files up to ``batch_bytes``, at least one. Every batch has a fixed cost and may rewrite
    much of a current table, so many small files should not become as many batches.
    """
    table = read_table(spark, folder, name)
    reader = spark.readStream.schema(table.schema).option("maxBytesPerTrigger", batch_bytes)
    # Spark lists the files, so this also holds for stores that only Spark can read.
    if any(path.endswith(f"/{name}.parquet") for path in table.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


def _label(df: DataFrame, centres: Sequence[tuple[int, Sequence[float]]], out_id: str) -> DataFrame:
    best = nearest_literal(XY, centres)
    return df.withColumn("_best", best).withColumn(out_id, F.col("_best.id")).withColumn("d2", F.col("_best.d2")).drop("_best")


def _epoch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"epoch={batch_id:012d}"))

    return write


def read_latest_epoch(spark: SparkSession, output: str) -> DataFrame:
    """The complete result written by the newest committed batch."""
    df = spark.read.parquet(output)
    newest = df.agg(F.max("epoch")).first()[0]
    return df.filter(F.col("epoch") == F.lit(newest)).drop("epoch")


def read_current(spark: SparkSession, output: str, schema: str | None = None, before: int | None = None) -> DataFrame:
    """Rows of an upserted table, with their ``bucket``: each bucket's newest version (older than batch ``before``)."""
    reader = spark.read if schema is None else spark.read.schema(f"{schema}, version bigint, bucket int")
    stored = reader.parquet(output)
    if before is not None:
        stored = stored.where(F.col("version") < before)
    # One row per bucket, turned into a filter that prunes all other folders.
    newest = stored.groupBy("bucket").agg(F.max("version").alias("version")).collect()
    parts = [(F.col("bucket") == r["bucket"]) & (F.col("version") == r["version"]) for r in newest]
    return stored.where(reduce(lambda a, b: a | b, parts, F.lit(False))).drop("version")


def _upsert_writer(output: str, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame], prepare: Callable[[DataFrame], DataFrame] | None = None):
    """Merges each batch into the table at ``output``; ``merge`` leaves the current rows of old and new ones.

    ``prepare`` turns a batch that comes straight from its source into rows of the table. Such a batch is read
    again where only its keys are needed; any other batch is kept while it is merged.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        made = prepare(batch) if prepare else batch
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in made.schema)
        rows = made.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int"))
        rows = rows if prepare else rows.persist()
        try:
            merged = rows
            if batch_id > 0:
                touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
                stored = read_current(batch.sparkSession, output, schema, before=batch_id)
                merged = stored.where(F.col("bucket").isin(touched)).unionByName(rows)
            merge(merged).write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(output, f"version={batch_id}"))
        finally:
            if not prepare:
                rows.unpersist()

    return write


def label_points(source: DataFrame, centres, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each usable point once, labelled with its nearest fixed centre."""
    pts = source.filter(usable(source)).dropDuplicates(["point_id"])
    labelled = _label(pts.select("point_id", "dataset", "captured_at", "x", "y"), centres, "center_id")
    out = labelled.select("point_id", "dataset", "captured_at", "center_id", "d2")
    return (
        out.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start(output)
    )


def hourly_cluster_load(source: DataFrame, centres, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Points and squared error per capture hour and nearest centre; late rows count in their hour.

    Only hours with new points are written again.
    """

    def newest(loads: DataFrame) -> DataFrame:
        # The counts only grow, so an hour's newest row has the most points.
        last = F.max(F.struct("points", "sse")).alias("_l")
        return loads.groupBy("hour_start", "center_id", "bucket").agg(last).select("hour_start", "center_id", "_l.points", "_l.sse", "bucket")

    pts = source.filter(usable(source) & F.col("captured_at").isNotNull()).dropDuplicates(["point_id"])
    labelled = _label(pts.select("point_id", "captured_at", "x", "y"), centres, "center_id")
    hours = labelled.groupBy(F.window("captured_at", "1 hour").getField("start").alias("hour_start"), "center_id").agg(
        F.count(F.lit(1)).alias("points"), F.sum("d2").alias("sse")
    )
    return (
        hours.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_writer(output, ["hour_start"], newest))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_hourly_load(spark: SparkSession, output: str) -> DataFrame:
    """The hourly load of all points so far: hour_start, center_id, points, sse."""
    return read_current(spark, output).select("hour_start", "center_id", "points", "sse")


def running_centroids(source: DataFrame, centres, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per nearest centre: points, mean and squared error to the mean, kept as streaming state."""
    pts = source.filter(usable(source)).dropDuplicates(["point_id"])
    labelled = _label(pts.select("point_id", "x", "y"), centres, "center_id")
    n = F.count(F.lit(1))
    stats = labelled.groupBy("center_id").agg(
        n.alias("points"), F.avg("x").alias("x"), F.avg("y").alias("y"), ((F.var_pop("x") + F.var_pop("y")) * n).alias("sse")
    )
    return (
        stats.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_epoch_writer(output))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def upsert_tags(source: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge tag events into the current-tags table; an older event never replaces a newer one."""

    def newest(tags: DataFrame) -> DataFrame:
        last = F.max(F.struct("tagged_at", "cluster")).alias("_t")
        return tags.groupBy("point_id", "tagger", "bucket").agg(last).select("point_id", "tagger", "_t.cluster", "_t.tagged_at", "bucket")

    return (
        source.select("point_id", "tagger", "cluster", "tagged_at")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_writer(output, ["point_id", "tagger"], newest))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def merge_tag_events(events: DataFrame, output: str, load: int) -> DataFrame:
    """Upsert one load of tag events into the table at ``output``, keyed by point and tagger, and read it back.

    Loads are numbered from 0, which starts the table; a load that is repeated replaces its own result. The table
    keeps each pair's event times, so events that arrive again are not counted twice. Returns point_id, tagger,
    cluster, tagged_at and events.
    """

    def merged(tags: DataFrame) -> DataFrame:
        last, times = F.max(F.struct("tagged_at", "cluster")).alias("_t"), F.array_distinct(F.flatten(F.collect_set("times"))).alias("times")
        return tags.groupBy("point_id", "tagger", "bucket").agg(last, times).select("point_id", "tagger", "_t.cluster", "_t.tagged_at", "times", "bucket")

    rows = events.select("point_id", "tagger", "cluster", "tagged_at", F.array("tagged_at").alias("times"))
    _upsert_writer(output, ["point_id", "tagger"], merged)(rows, load)
    current = read_current(events.sparkSession, output)
    return current.select("point_id", "tagger", "cluster", "tagged_at", F.size("times").cast("bigint").alias("events"))


def read_current_tags(spark: SparkSession, output: str) -> DataFrame:
    """The current-tags table: point_id, tagger, cluster, tagged_at."""
    return read_current(spark, output).select("point_id", "tagger", "cluster", "tagged_at")


def ingest_lines(source: DataFrame, output: str, checkpoint: str, reps=None, trigger: dict | None = None) -> StreamingQuery:
    """Merge arriving lines, classified (and labelled when ``reps`` is given), into a table of current files.

    A re-delivered file replaces all lines of its earlier version. Bad lines are kept with their reason.
    """

    def classified(lines: DataFrame) -> DataFrame:
        rows = pf.classify_point_lines(lines)
        if reps is None:
            return rows
        return rows.withColumn("cluster", F.when(F.col("kind") == "good", nearest_literal(XY, reps).getField("id")))

    return (
        source.select("file_path", "modified_at", "line_no", "value")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_writer(output, ["file_path"], pf.current_versions, classified))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines of the current version of every ingested file."""
    return read_current(spark, output).drop("bucket")


def current_points(spark: SparkSession, output: str) -> DataFrame:
    """Typed points of the current file versions: file_path, line_no, modified_at, x, y."""
    return current_lines(spark, output).filter(F.col("kind") == "good").select("file_path", "line_no", "modified_at", "x", "y")


def current_bad_lines(spark: SparkSession, output: str) -> DataFrame:
    """Quarantined lines of the current file versions, with their reason."""
    return current_lines(spark, output).filter(F.col("kind") == "bad").select("file_path", "line_no", "value", "reason")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a stream started with an ``availableNow`` trigger and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
