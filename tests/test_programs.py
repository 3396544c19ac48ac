"""The command-line programs over a folder of text point files written by the test."""

import os

import numpy as np
import pytest
from clumps.sources import point_files as pf


def test_line_numbers_across_file_splits(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    # Made-up file whose x value is its own line number.
    (folder / "a.csv").write_text("".join(f"{i},0\r\n" for i in range(1, 5001)))
    (folder / "b.csv").write_text("".join(f"{i},1\n" for i in range(1, 301)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = pf.read_point_folder(spark, str(folder))
        assert lines.rdd.getNumPartitions() > 5
        pts = pf.parse_point_lines(lines).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(pts) == 5300
    assert all(int(r["x"]) == r["line_no"] for r in pts)


def test_byte_order_mark_makes_a_line_bad(spark, tmp_path):
    folder = tmp_path / "marked"
    folder.mkdir()
    # Made-up files: with and without a mark, with and without a last line end.
    mark = b"\xef\xbb\xbf"
    (folder / "a.csv").write_bytes(mark + b"1,2\n3,4\n")
    (folder / "b.csv").write_bytes(mark + b"5,6")
    (folder / "c.csv").write_bytes(b"7,8\n9,10")
    (folder / "d.csv").write_bytes(b"\n\n11,12\n")
    lines = pf.read_point_folder(spark, str(folder))
    assert sorted(r["x"] for r in pf.parse_point_lines(lines).collect()) == [3, 7, 9, 11]
    bad = {(os.path.basename(r["file_path"]), r["line_no"], r["reason"]) for r in pf.quarantine(lines).collect()}
    assert bad == {("a.csv", 1, "not_a_number"), ("b.csv", 1, "not_a_number")}


def test_a_validation_report_refuses_bad_files(spark, tmp_path):
    # Made-up point files, one of them with a junk line.
    (tmp_path / "good.csv").write_text("1,2\n")
    (tmp_path / "junk.csv").write_text("1,2\nx\n")
    report = pf.validate_files(pf.read_point_folder(spark, str(tmp_path)))
    pf.strict_check(report.where("file_path like '%good.csv'"))
    with pytest.raises(ValueError, match="junk.csv has a bad line at 2"):
        pf.strict_check(report)
