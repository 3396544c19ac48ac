"""Physical plans: labelling is a map over the points, filters reach the scan."""

import os

from pyspark.sql import functions as F

from clumps.operators import assign
from clumps.sources import point_files as pf
from clumps.sources.tables import load_usable_points


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_literal_assignment_has_no_shuffle_or_python(spark):
    pts = spark.range(1000).select(F.col("id").alias("point_id"), F.col("id").cast("double").alias("x"), F.lit(0.0).alias("y"))
    model = {(): [(0, [0.0, 0.0]), (1, [500.0, 0.0]), (2, [999.0, 0.0])]}
    plan = _plan(assign.assign_with_model(pts, model, plan="literal"))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_usable_points_filter_reaches_scan(spark, data_dir):
    df = load_usable_points(spark, os.path.join(data_dir, "sf0.001"), ())
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y)" in text or "IsNotNull(x)" in text
    assert "captured_at" not in text.split("ReadSchema")[-1].split("\n")[0]


def _lines(spark):
    path, at = F.lit("a.csv").alias("file_path"), F.lit("2026-06-01 10:00:00").cast("timestamp_ntz").alias("modified_at")
    return spark.range(100).select(path, at, F.col("id").alias("line_no"), F.concat("id", F.lit(",2")).alias("value"))


def test_lines_are_dealt_out_before_repeats_are_removed(spark):
    plan = _plan(pf.current_versions(_lines(spark)))
    # The last lines of a plan come first: no aggregate may hold the lines that a task has read.
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning")


def test_fields_become_numbers_once(spark):
    plan = _plan(pf.classify_point_lines(_lines(spark)))
    # Once for the coordinate and once for the reason of a bad line.
    assert plan.count("try_cast(_f0") == 2
