"""The clustered layout skips files on both filters, and refunds are paired one to one."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from tests.compare import bag
from tripmarts import jobs
from tripmarts.plans import refunds


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_clustered_table_holds_all_rows_and_skips_most_files(spark, request, capsys, dataset):
    root = request.getfixturevalue(dataset)
    report = {(r["filter"], r["value"]): (r["trips"], r["skipped_pct"]) for r in jobs.silver_clustered(spark, root).collect()}
    path = capsys.readouterr().out.split("the table lies in ")[1].split("\n")[0]
    stored = spark.read.parquet(path)
    assert bag(stored.collect()) == bag(jobs.silver_rideshare(spark, root).collect())
    files = duckdb.connect().execute(
        "SELECT filename, COUNT(*), MIN(pu_location_id), MAX(pu_location_id), strftime(MIN(pickup_datetime), '%Y-%m'), strftime(MAX(pickup_datetime), '%Y-%m') "
        f"FROM read_parquet('{path}/*.parquet', filename = true) GROUP BY 1"
    ).fetchall()
    sizes = [f[1] for f in files]
    assert len(files) >= 64 and max(sizes) < 4 * sum(sizes) / len(sizes)
    trips = Counter(r["pu_location_id"] for r in stored.select("pu_location_id").collect())
    assert {v for f, v in report if f == "zone"} == {str(z) for z in trips if z is not None}
    for (kind, value), (n, skipped) in report.items():
        if kind == "zone":
            assert n == trips[int(value)]
            skip = sum(f[2] is None or not f[2] <= int(value) <= f[3] for f in files)
        else:
            skip = sum(not f[4] <= value <= f[5] for f in files)
        assert abs(skipped - 100 * skip / len(files)) < 1e-9
    for kind in ("zone", "month"):
        pcts = [s for (k, _), (_, s) in report.items() if k == kind]
        assert sum(pcts) / len(pcts) >= 60


def test_refunds_are_matched_one_to_one(spark):
    noon = dt.datetime(2020, 1, 1, 12)
    same = [(noon, None, 1, 2, 3.5, f) for f in (-10.0, -10.0, -10.0, 10.0, 10.0)]
    other = [(noon, noon, 1, 2, 3.5, -10.0), (noon, None, 1, 2, None, -7.0), (noon, None, 1, 2, None, 7.001), (noon, None, 1, 2, None, None)]
    schema = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pu_location_id int, do_location_id int, trip_distance double, fare_amount double"
    rows = refunds.match_refunds(spark.createDataFrame(same + other, schema)).collect()
    assert Counter((r["fare_amount"], r["matched"]) for r in rows) == {(-10.0, True): 2, (-10.0, False): 2, (-7.0, True): 1}


def test_a_repeated_row_is_restored_in_pieces(spark):
    rows = spark.createDataFrame([("a", 250_001), ("b", 1)], "name string, n long")
    out = refunds.repeat_rows(rows, "n", "number")
    assert out.count() == 250_002 and out.select("name", "number").distinct().count() == 250_002
