"""The command-line runner lists jobs and runs one inside the current session."""

from __future__ import annotations

import pytest

from tripmarts.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("full_build_audit", "mode_shift_yoy", "trips_by_zone"):
        assert name in out
    assert len(available_jobs()) == len(out.strip().splitlines())


def test_runs_a_job_and_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "shift")
    assert main(["mode_shift_yoy", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 6


def test_passes_options_to_the_job(spark, sf001, capsys):
    assert main(["trips_by_year", sf001, "--years", "2020", "--split-mb", "1"]) == 0
    out = capsys.readouterr().out
    assert "2020" in out and "2025" not in out and "stored tables lie under" in out
    with pytest.raises(SystemExit):
        main(["trips_by_year", sf001, "--min-miles", "3"])


def test_runs_a_job_over_monthly_deliveries(spark, tmp_path, capsys):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    pickups = [dt.datetime(2020, 5, 1, h) for h in range(3)]
    for name, cols in {
        "yellow_tripdata_2020-05.parquet": {
            "tpep_pickup_datetime": pickups, "tpep_dropoff_datetime": pickups, "passenger_count": [1.0] * 3,
            "trip_distance": [1.0] * 3, "PULocationID": [1] * 3, "DOLocationID": [1] * 3, "payment_type": [1] * 3,
            "fare_amount": [5.0] * 3, "tip_amount": [0.0] * 3, "total_amount": [5.0] * 3,
        },
        "fhvhv_tripdata_2020-05.parquet": {
            "pickup_datetime": pickups[:2], "dropoff_datetime": pickups[:2], "PULocationID": [1] * 2,
            "DOLocationID": [1] * 2, "trip_miles": [1.0] * 2, "base_passenger_fare": [5.0] * 2, "tips": [0.0] * 2,
        },
    }.items():
        pq.write_table(pa.table(cols), str(tmp_path / name))
    (tmp_path / "taxi_zone_lookup.csv").write_text("LocationID,Borough,Zone,service_zone\n1,Queens,Astoria,Boro Zone\n")
    out = str(tmp_path / "zones-out")
    assert main(["trips_by_zone", str(tmp_path), "--deliveries", "--out", out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("Queens", "rideshare", 2), ("Queens", "yellow", 3)]
