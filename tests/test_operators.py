"""Operators on small hand-checkable inputs, built in each test."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clumps.operators import assign, linkage, merge, representatives, stats
from clumps.operators.kmeans import lloyd
from clumps.operators.sample import sample_points, smallest_hash
from clumps.sources import point_files as pf


def points_df(spark, xs, ys=None, start_id=1, parts=1):
    ys = ys if ys is not None else [0.0] * len(xs)
    pdf = pd.DataFrame({"point_id": np.arange(start_id, start_id + len(xs), dtype=np.int64), "x": xs, "y": ys})
    pdf["x"] = pdf["x"].astype(float)
    pdf["y"] = pdf["y"].astype(float)
    return spark.createDataFrame(pdf).repartition(parts)


def lines_df(spark, values, path="landing/points/2026/06/01/a.csv"):
    rows = [(path, datetime.datetime(2026, 6, 1, 10), i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp_ntz, line_no bigint, value string")


def test_parsing_rules(spark):
    # Made-up point-file lines, covering the accepted and rejected forms.
    values = ["1.5,-2.0", " 1e2 , 3 \r", "1,2,extra", "1,2", "1,2", "", "  \t", "x,y", "7", "NaN,1",
              "+.5,1.", "﻿1,2", "1−2,3", "inf,2", "1.2.3,4", "1,2\r\r", "-0.0,5e-1"]
    classified = pf.classify_point_lines(lines_df(spark, values)).orderBy("line_no").collect()
    kinds = [r["kind"] for r in classified]
    assert kinds == ["good", "good", "good", "good", "good", "blank", "blank", "bad", "bad", "bad",
                     "good", "bad", "bad", "bad", "bad", "bad", "good"]
    good = {r["line_no"]: (r["x"], r["y"]) for r in classified if r["kind"] == "good"}
    assert good[1] == (1.5, -2.0) and good[2] == (100.0, 3.0) and good[3] == (1.0, 2.0) and good[11] == (0.5, 1.0)
    reasons = {r["line_no"]: r["reason"] for r in classified if r["kind"] == "bad"}
    assert reasons[8] == "not_a_number" and reasons[9] == "too_few_fields" and reasons[10] == "not_finite"
    assert reasons[14] == "not_finite" and reasons[15] == "not_a_number"


def test_read_points_ids_unique_and_ordered(spark):
    # Two made-up files, one re-delivered with new content.
    rows = [
        ("landing/points/2026/06/01/a.csv", datetime.datetime(2026, 6, 1), 1, "1,1"),
        ("landing/points/2026/06/01/a.csv", datetime.datetime(2026, 6, 1), 2, "2,2"),
        ("landing/points/2026/06/01/a.csv", datetime.datetime(2026, 6, 3), 1, "5,5"),
        ("landing/points/2026/06/01/b.csv", datetime.datetime(2026, 6, 1), 1, "1,1"),
        ("landing/points/2026/06/01/b.csv", datetime.datetime(2026, 6, 1), 1, "1,1"),
        ("landing/points/2026/06/01/b.csv", datetime.datetime(2026, 6, 1), 2, "1,1"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, modified_at timestamp_ntz, line_no bigint, value string")
    pts = pf.read_points(lines).orderBy("point_id").collect()
    assert [(r["file_path"][-5:], r["line_no"], r["x"]) for r in pts] == [("a.csv", 1, 5.0), ("b.csv", 1, 1.0), ("b.csv", 2, 1.0)]
    assert len({r["point_id"] for r in pts}) == 3


def test_labeled_round_trip_keeps_doubles(spark, tmp_path):
    vals = [0.1, -0.0, 1e-300, 123456789.123456789, 2.0 / 3.0, 1e8]
    df = spark.createDataFrame([(v, -v, i - 1) for i, v in enumerate(vals)], "x double, y double, cluster bigint")
    path = str(tmp_path / "lab")
    pf.write_labeled(df, path)
    back = sorted((r["x"], r["y"], r["cluster"]) for r in pf.read_labeled(spark, path).collect())
    assert back == sorted((r["x"], r["y"], r["cluster"]) for r in df.collect())


def test_label_line_rules(spark):
    # Made-up labelled-point lines.
    values = ["1,2,3", "1,2,3.0", "1,2,cluster3", "(1,2,3)", "1,2", "1,2, -1 ,x", "1,2,+4\r"]
    rows = [("runs/r1/a.txt", i + 1, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, value string")
    got = {r["line_no"]: r["cluster"] for r in pf.read_labeled_lines(df).collect()}
    assert got == {1: 3, 6: -1, 7: 4}


def test_farthest_first_picks_and_ties(spark):
    labelled = points_df(spark, [0, 10, 10, 0, 5, 1], [0, 0, 10, 10, 0, 1]).withColumn("cluster", F.lit(1))
    reps = representatives.scatter(labelled, 5).orderBy("rank").collect()
    assert [r["point_id"] for r in reps] == [6, 3, 4, 2, 5]
    assert reps[0]["distance"] is None
    dist = [r["distance"] for r in reps[1:]]
    assert dist == sorted(dist, reverse=True)
    all_reps = representatives.scatter(labelled, 10).collect()
    assert sorted(r["point_id"] for r in all_reps) == [1, 2, 3, 4, 5, 6]


def test_farthest_first_stops_at_distance_zero(spark):
    labelled = points_df(spark, [1, 1, 1], [2, 2, 2]).withColumn("cluster", F.lit(7))
    assert representatives.scatter(labelled, 5).count() == 1


def test_shrink_vector_form(spark):
    rows = [(1, r, i, float(x), float(y)) for r, (i, x, y) in enumerate([(1, 0, 0), (2, 10, 0), (3, 10, 10), (4, 0, 10), (5, 5, 0)])]
    reps = spark.createDataFrame(rows, "cluster long, rank int, point_id long, x double, y double")
    moved = {r["point_id"]: (r["x"], r["y"]) for r in representatives.shrink(reps, 0.2).collect()}
    assert moved[5] == pytest.approx((5.0, 0.8)) and moved[1] == pytest.approx((1.0, 0.8)) and moved[3] == pytest.approx((9.0, 8.8))
    alone = spark.createDataFrame([(2, 0, 9, 3.0, 4.0)], reps.schema)
    assert [(r["x"], r["y"]) for r in representatives.shrink(alone, 0.2).collect()] == [(3.0, 4.0)]
    same = {r["point_id"]: (r["x"], r["y"]) for r in representatives.shrink(reps, 0.0).collect()}
    assert same[3] == (10.0, 10.0)


def test_two_labellings_and_two_sse(spark):
    pts = points_df(spark, [0, 2, 5, 12, 20, 21])
    centres = spark.createDataFrame([(i, float(x), 0.0) for i, x in enumerate([0, 2, 5, 20, 21])], "center_id long, x double, y double")
    mapping = merge.survivors(centres, 2)
    merged = merge.merge_centers(centres, 2).select("center_id", "x", "y")
    near_k = assign.assign_nearest(pts, centres)
    relabelled = merge.relabel(near_k, mapping, "center_id", "cluster").orderBy("point_id").collect()
    assert [r["cluster"] for r in relabelled] == [0, 0, 0, 0, 3, 3]
    near = assign.assign_nearest(pts, merged).orderBy("point_id").collect()
    assert [r["center_id"] for r in near] == [0, 0, 0, 3, 3, 3]
    assert sum(r["d2"] for r in near) == pytest.approx(86.75)
    lab = assign.assign_nearest(pts, merged, out_id="cluster")
    total = stats.sse_to_centroids(lab).first()["sse"]
    assert total == pytest.approx(61.3333333, rel=1e-6)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_centroid_across_partitions(spark, parts):
    df = points_df(spark, [0, 2, 4, 6], parts=parts).withColumn("cluster", F.lit(1))
    row = stats.cluster_report(df).first()
    assert (row["size"], row["x"]) == (4, 3.0)
    assert row["sse"] == pytest.approx(20.0, rel=1e-12)


def test_far_points_and_ties(spark):
    pts = points_df(spark, [5.0, 1e8])
    centres = spark.createDataFrame([(0, 0.0, 0.0), (1, 10.0, 0.0)], "center_id long, x double, y double")
    for plan in ["literal", "wide", "numpy", "array"]:
        model = assign.driver_model(centres, "center_id", ["x", "y"])
        got = [r["center_id"] for r in assign.assign_with_model(pts, model, plan=plan).orderBy("point_id").collect()]
        assert got == [0, 1], plan


def test_assignment_plans_agree(spark):
    rng = np.random.default_rng(3)
    pts = points_df(spark, rng.integers(0, 20, 300), rng.integers(0, 20, 300), parts=4)
    centres = spark.createDataFrame([(int(i), float(a), float(b)) for i, (a, b) in enumerate(rng.integers(0, 20, (12, 2)))], "center_id long, x double, y double")
    model = assign.driver_model(centres, "center_id", ["x", "y"])
    results = []
    for plan in ["literal", "wide", "numpy", "array"]:
        got = assign.assign_with_model(pts, model, plan=plan).orderBy("point_id").select("center_id", "d2").collect()
        results.append([tuple(r) for r in got])
    assert all(r == results[0] for r in results[1:])


def test_kmeans_converges_to_known_centres(spark):
    pts = points_df(spark, [0, 1, 2, 3, 4, 5, 6, 8, 9])
    model = lloyd(pts, {(): [(0, [0.0, 0.0]), (1, [9.0, 0.0])]}, max_iter=50, tol=0.0)
    centres = sorted(pt[0] for _, pt in model[()])
    assert centres == [2.0, 7.0]


@pytest.mark.parametrize("min_blocks", [1, 2, 5])
def test_single_linkage_chain_any_blocks(spark, min_blocks):
    pts = points_df(spark, [0, 1, 2, 3, 4, 5, 6, 8, 9], parts=3)
    labels = linkage.single_linkage(pts, 2, min_blocks=min_blocks).orderBy("point_id").collect()
    assert [r["cluster"] for r in labels] == [1] * 7 + [8, 8]
    with pytest.raises(ValueError):
        linkage.single_linkage(pts, 10)


def test_single_linkage_by_group_small_groups_are_singletons(spark):
    pts = points_df(spark, [0, 1, 2, 10, 11]).withColumn("g", F.when(F.col("point_id") <= 3, "a").otherwise("b"))
    labels = {r["point_id"]: r["cluster"] for r in linkage.single_linkage(pts, 2, by=("g",)).collect()}
    assert labels == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}


@pytest.mark.parametrize("seed", [0, 1])
def test_distributed_mst_matches_brute_force(spark, seed):
    from tests.test_kernels import brute_mst

    rng = np.random.default_rng(seed)
    xs, ys = rng.integers(0, 8, 150), rng.integers(0, 8, 150)
    pts = points_df(spark, xs, ys, start_id=100, parts=4)
    _, blo, bhi, bw = brute_mst(np.arange(100, 250), np.c_[xs, ys].astype(float))
    for mb, fanout in [(1, 4), (4, 4), (20, 2)]:
        tree = linkage.spanning_tree(pts, min_blocks=mb, fanout=fanout).orderBy(F.col("rank").desc()).collect()
        assert [(r["src"], r["dst"], r["d2"]) for r in tree] == list(zip(blo.tolist(), bhi.tolist(), bw.tolist()))


def test_reduction_levels_keep_labels_by_group(spark):
    rng = np.random.default_rng(11)
    pts = points_df(spark, rng.integers(0, 9, 200), rng.integers(0, 9, 200), parts=3).withColumn(
        "g", (F.col("point_id") % 3).cast("string")
    )
    base = sorted(tuple(r) for r in linkage.single_linkage(pts, 4, by=("g",)).collect())
    deep = sorted(tuple(r) for r in linkage.single_linkage(pts, 4, by=("g",), min_blocks=16, fanout=2).collect())
    assert base == deep


def test_hash_sample_is_partition_invariant_and_nested(spark):
    pts = points_df(spark, list(range(2000)))
    a = {r["point_id"] for r in sample_points(pts, 0.1, 1).collect()}
    b = {r["point_id"] for r in sample_points(pts.repartition(7), 0.1, 1).collect()}
    c = {r["point_id"] for r in sample_points(pts, 0.3, 1).collect()}
    assert a == b and a <= c and 100 < len(a) < 300
    first = smallest_hash(pts, 3, 1).orderBy("pick").collect()
    assert [r["pick"] for r in first] == [0, 1, 2]


def test_pairs_exclude_by_id_only(spark):
    centres = spark.createDataFrame([(0, 1.0, 1.0), (1, 1.0, 1.0), (2, 4.0, 5.0)], "center_id long, x double, y double")
    pairs = {(r["left"], r["right"]): r["distance"] for r in merge.pairwise_distances(centres).collect()}
    assert pairs == {(0, 1): 0.0, (0, 2): 5.0, (1, 2): 5.0}
    best = merge.closest_pair(centres).first()
    assert (best["left"], best["right"], best["distance"]) == (0, 1, 0.0)


def test_grouped_kmeans_equals_separate_fits(spark):
    from clumps.operators.kmeans import fit_kmeans

    rng = np.random.default_rng(2)
    pts = points_df(spark, rng.normal(0, 5, 400).round(2), rng.normal(0, 5, 400).round(2), parts=4).withColumn(
        "g", F.when(F.col("point_id") % 2 == 0, "even").otherwise("odd")
    )
    together = fit_kmeans(pts, 4, 30, 0.0, 1, by=("g",))
    for g in ("even", "odd"):
        alone = fit_kmeans(pts.filter(F.col("g") == g).drop("g"), 4, 30, 0.0, 1)
        assert together[(g,)] == alone[()]


def test_features_round_trip_and_cost(spark):
    from clumps.sources.tables import to_columns, to_points

    df = spark.createDataFrame([(1, 1, 2.5), (2, 3, -1.0)], "k long, a int, b double")
    pts = to_points(df, "k", ["a", "b"])
    assert [r["features"] for r in pts.orderBy("point_id").collect()] == [[1.0, 2.5], [3.0, -1.0]]
    cols = to_columns(pts, ["x", "y"])
    centres = spark.createDataFrame([(0, 0.0, 0.0)], "center_id long, x double, y double")
    assert stats.cost(cols, centres) == pytest.approx(1 + 6.25 + 9 + 1)


def test_adjusted_rand_index_edge_groups(spark):
    from clumps.operators import evaluation as ev

    rows = [("a", 1, 1), ("b", 1, 2), ("b", 1, 2), ("b", 2, 3), ("b", 2, 3)]
    df = spark.createDataFrame(rows, "g string, p long, t long")
    res = {r["g"]: (r["points"], r["ari"]) for r in ev.adjusted_rand_index(ev.contingency(df, "p", "t", by=("g",)), "p", "t", by=("g",)).collect()}
    assert res["a"] == (1, 1.0)
    assert res["b"] == (4, 1.0)
