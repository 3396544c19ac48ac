"""Streaming jobs: restarts neither lose nor repeat rows, and re-deliveries replace files."""

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F

from clumps.sources import point_files as pf
from clumps.sources.tables import read_table
from clumps.streaming import jobs

CENTRES = [(0, [0.0, 0.0]), (1, [100.0, 0.0])]


def _staged(spark, tmp_path, rows, schema, parts):
    folder = str(tmp_path / "landing")
    spark.createDataFrame(rows, schema).repartition(parts).write.parquet(folder)
    return folder


def _stream(spark, folder, schema, per_batch=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch).parquet(folder)


def test_label_points_once_across_restart(spark, tmp_path):
    schema = "point_id bigint, dataset string, x double, y double, captured_at timestamp_ntz"
    t = datetime.datetime(2026, 6, 1)
    # Made-up points; ids 1 and 2 arrive several times, id 9 has no finite x.
    rows = [(i % 40, "d", float(i % 40), 0.0, t) for i in range(200)] + [(9999, "d", float("nan"), 1.0, t)]
    src = _staged(spark, tmp_path, rows, schema, 6)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = jobs.label_points(_stream(spark, src, schema), CENTRES, out, ckpt, trigger={"processingTime": "0 seconds"})
    deadline = time.time() + 60
    while len(first.recentProgress) < 2 and time.time() < deadline:
        time.sleep(0.2)
    first.stop()
    jobs.run_to_end(jobs.label_points(_stream(spark, src, schema), CENTRES, out, ckpt))
    got = spark.read.parquet(out)
    assert got.count() == 40
    assert got.select("point_id").distinct().count() == 40
    labels = {r["point_id"]: r["center_id"] for r in got.collect()}
    assert labels[10] == 0 and labels[39] == 0


def test_partial_run_then_resume(spark, tmp_path):
    schema = "point_id bigint, dataset string, x double, y double, captured_at timestamp_ntz"
    t = datetime.datetime(2026, 6, 1, 5, 30)
    rows = [(i % 30, "d", float(i % 30) * 10, 0.0, t + datetime.timedelta(hours=i % 3)) for i in range(120)]
    src = _staged(spark, tmp_path, rows, schema, 4)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q1 = jobs.hourly_cluster_load(_stream(spark, src, schema), CENTRES, out, ckpt, trigger={"processingTime": "0 seconds"})
    q1.processAllAvailable()
    q1.stop()
    jobs.run_to_end(jobs.hourly_cluster_load(_stream(spark, src, schema), CENTRES, out, ckpt))
    # Each point_id arrives four times, always in the same hour.
    want = {}
    for _, _, x, _, hour in {r[0]: r for r in rows}.values():
        d2, centre = min(((x - c[0]) ** 2 + c[1] ** 2, i) for i, c in CENTRES)
        points, sse = want.get((hour.hour, centre), (0, 0.0))
        want[hour.hour, centre] = (points + 1, sse + d2)
    got = {(r["hour_start"].hour, r["center_id"]): (r["points"], r["sse"]) for r in jobs.read_hourly_load(spark, out).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_redelivered_file_replaces_older_version(spark, tmp_path):
    schema = "file_path string, modified_at timestamp_ntz, line_no bigint, value string"
    old, new = datetime.datetime(2026, 6, 1), datetime.datetime(2026, 6, 4)
    # Made-up file lines: a.csv is delivered twice with different content.
    batch1 = [("landing/points/2026/06/01/a.csv", old, 1, "1,1"), ("landing/points/2026/06/01/a.csv", old, 2, "2,2"),
              ("landing/points/2026/06/01/b.csv", old, 1, "x,y")]
    batch2 = [("landing/points/2026/06/01/a.csv", new, 1, "7,7\r")]
    src = str(tmp_path / "landing")
    spark.createDataFrame(batch1, schema).coalesce(1).write.parquet(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_to_end(jobs.ingest_lines(_stream(spark, src, schema), out, ckpt))
    assert sorted(r["x"] for r in jobs.current_points(spark, out).collect()) == [1.0, 2.0]
    spark.createDataFrame(batch2, schema).coalesce(1).write.mode("append").parquet(src)
    jobs.run_to_end(jobs.ingest_lines(_stream(spark, src, schema), out, ckpt))
    pts = jobs.current_points(spark, out).collect()
    assert [(r["line_no"], r["x"]) for r in pts] == [(1, 7.0)]
    assert [r["reason"] for r in jobs.current_bad_lines(spark, out).collect()] == ["not_a_number"]


def test_tags_upsert_ignores_older_events(spark, tmp_path):
    schema = "point_id bigint, tagger string, cluster bigint, tagged_at timestamp_ntz"
    t = datetime.datetime(2026, 6, 1)
    src = str(tmp_path / "landing")
    spark.createDataFrame([(1, "truth", 5, t + datetime.timedelta(days=2))], schema).write.parquet(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_to_end(jobs.upsert_tags(_stream(spark, src, schema), out, ckpt))
    spark.createDataFrame([(1, "truth", 3, t), (1, "truth", None, t + datetime.timedelta(days=3))], schema).write.mode("append").parquet(src)
    jobs.run_to_end(jobs.upsert_tags(_stream(spark, src, schema), out, ckpt))
    rows = jobs.read_current_tags(spark, out).collect()
    assert [(r["cluster"], r["tagged_at"].day) for r in rows] == [(None, 4)]


def test_upserts_rewrite_only_touched_buckets(spark, tmp_path):
    schema = "point_id bigint, tagger string, cluster bigint, tagged_at timestamp_ntz"
    t = datetime.datetime(2026, 6, 1)
    src, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))
    # Made-up tags: 200 points, then a newer tag of one of them, each in its own run.
    for rows in ([(i, "truth", i, t) for i in range(200)], [(7, "truth", 0, t + datetime.timedelta(days=1))]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        jobs.run_to_end(jobs.upsert_tags(_stream(spark, src, schema), out, ckpt))
    assert {r["point_id"]: r["cluster"] for r in jobs.read_current_tags(spark, out).collect()} == {i: i for i in range(200)} | {7: 0}
    versions = spark.read.parquet(out).groupBy("version").agg(F.count_distinct("bucket")).collect()
    assert {r[0]: r[1] for r in versions} == {0: jobs.BUCKETS, 1: 1}


def test_stream_table_reads_given_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stream = jobs.stream_table(spark, folder, "center_sets")
    assert stream.isStreaming
    assert stream.schema == read_table(spark, folder, "center_sets").schema


def test_tag_loads_are_merged_into_an_existing_table(spark, tmp_path):
    """Made-up events over three loads, the last of them repeated: late, repeated and taken-back tags."""
    out = str(tmp_path / "tags")
    loads = [[(1, "a", 5, 10), (2, "a", 7, 3)], [(1, "a", 4, 8), (1, "b", 1, 1), (2, "a", 7, 3)], [(2, "a", None, 9)]]
    for load in (0, 1, 2, 2):
        events = spark.createDataFrame(loads[load], "point_id long, tagger string, cluster long, tagged_at int")
        current = jobs.merge_tag_events(events, out, load)
    assert sorted(map(tuple, current.collect())) == [(1, "a", 5, 10, 2), (1, "b", 1, 1, 1), (2, "a", None, 9, 2)]


def test_small_files_are_read_in_one_batch(spark, tmp_path):
    """Made-up tags in six files: one batch takes them all, and a small limit makes one batch of each."""
    folder = str(tmp_path)
    tags = spark.range(60).selectExpr("id as point_id", "'a' as tagger", "id as cluster", "timestamp'2026-06-01' as tagged_at")
    tags.repartition(6).write.parquet(os.path.join(folder, "point_tags.parquet"))
    for limit, batches in ((jobs.BATCH_BYTES, 1), (1, 6)):
        out, ckpt = os.path.join(folder, f"out{limit}"), os.path.join(folder, f"ckpt{limit}")
        jobs.run_to_end(jobs.upsert_tags(jobs.stream_table(spark, folder, "point_tags", limit), out, ckpt))
        assert jobs.read_current_tags(spark, out).count() == 60
        assert spark.read.parquet(out).select("version").distinct().count() == batches


def test_lines_are_classified_as_they_are_merged(spark, tmp_path):
    # Made-up deliveries of one file: the later one has a bad line.
    schema = "file_path string, modified_at timestamp_ntz, line_no bigint, value string"
    write = jobs._upsert_writer(str(tmp_path / "out"), ["file_path"], pf.current_versions, pf.classify_point_lines)
    for load, values in enumerate((["1,2", "3,4", "5,6"], ["7,8", "x,9"])):
        rows = [("a.csv", datetime.datetime(2026, 6, 1 + load), i, v) for i, v in enumerate(values)]
        write(spark.createDataFrame(rows, schema), load)
    found = jobs.current_lines(spark, str(tmp_path / "out")).select("line_no", "kind", "x", "reason").collect()
    assert sorted(map(tuple, found)) == [(0, "good", 7.0, None), (1, "bad", None, "not_a_number")]
