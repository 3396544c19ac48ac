"""CURE on the five planted blobs built from orders: each blob is one cluster."""

import os

import pytest

from clumps.plans import queries as q

EXPECTED_IDS = {
    "sf0.001": [14, 15, 16, 57, 148],
    "sf0.01": [14, 342, 716, 753, 920],
}


@pytest.mark.parametrize("scale", sorted(EXPECTED_IDS))
def test_planted_blobs_recovered(spark, data_dir, scale):
    rows = q.cure_report_planted(spark, os.path.join(data_dir, scale)).orderBy("cluster").collect()
    assert [r["cluster"] for r in rows] == EXPECTED_IDS[scale]
    size = {"sf0.001": 300, "sf0.01": 3000}[scale]
    assert all(r["size"] == size for r in rows)


def test_planted_report_values(spark, data_dir):
    rows = {r["cluster"]: r for r in q.cure_report_planted(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert rows[14]["x"] == pytest.approx(82.9347, abs=1e-4)
    assert rows[14]["y"] == pytest.approx(17.7452, abs=1e-4)
    assert rows[14]["sse"] == pytest.approx(16696.64, abs=1e-2)
    assert rows[920]["x"] == pytest.approx(2.9231, abs=1e-4)
    assert rows[920]["sse"] == pytest.approx(16879.41, abs=1e-2)


def test_planted_blobs_with_missing_keys(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    rows = q.cure_report_planted(spark, folder).collect()
    usable = spark.read.parquet(os.path.join(folder, "orders.parquet")).filter("o_custkey IS NOT NULL").count()
    assert len(rows) == 5
    assert sum(r["size"] for r in rows) == usable
    # One cluster per planted group: centroids sit 20 apart in x.
    assert sorted(round(r["x"] / 20) for r in rows) == [0, 1, 2, 3, 4]
