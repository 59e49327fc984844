"""Incremental monthly loads and file streams: re-deliveries, interruptions, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tripmarts.sources.feeds import RIDESHARE, RIDESHARE_RAW_SCHEMA, YELLOW
from tripmarts.sources.sinks import fresh_location, read_back
from tripmarts.streaming import incremental, monthly_counts, silver_stream


def _land_rideshare(folder: str, name: str, pickups: list[dt.datetime]) -> None:
    """Write one delivery with the full raw rideshare schema (other fields NULL)."""
    n = len(pickups)
    cols = {}
    for field in RIDESHARE_RAW_SCHEMA.fields:
        if field.name in ("pickup_datetime", "dropoff_datetime"):
            cols[field.name] = pa.array(pickups, pa.timestamp("us"))
        elif field.name in ("PULocationID", "DOLocationID"):
            cols[field.name] = pa.array([5] * n, pa.int64())
        elif field.name == "source_file":
            cols[field.name] = pa.array([name] * n, pa.string())
        else:
            typ = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "timestamp_ntz": pa.timestamp("us")}
            cols[field.name] = pa.array([None] * n, typ[field.dataType.simpleString()])
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(pa.table(cols), tmp)
    os.replace(tmp, os.path.join(folder, name))


def _land_yellow(folder: str, name: str, pickups: list[dt.datetime]) -> None:
    n = len(pickups)
    tmp = os.path.join(folder, f".{name}.tmp")
    pq.write_table(pa.table({"tpep_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
                             "passenger_count": pa.array([1] * n, pa.int64())}), tmp)
    os.replace(tmp, os.path.join(folder, name))


def _days(y, m, d, n):
    return [dt.datetime(y, m, d, h) for h in range(n)]


def test_incremental_loads_replace_redelivered_files(spark):
    landing = tempfile.mkdtemp(prefix="landing-")
    silver_dir = fresh_location(spark, "inc-silver")
    manifest = fresh_location(spark, "inc-manifest")
    _land_rideshare(landing, "fhvhv_tripdata_2019-02.parquet", _days(2019, 2, 3, 2) + [dt.datetime(2019, 1, 31, 23)])
    _land_rideshare(landing, "fhvhv_tripdata_2019-03.parquet", _days(2019, 3, 1, 2))

    assert incremental.load_pending(spark, landing, silver_dir, manifest) == [
        "fhvhv_tripdata_2019-02.parquet",
        "fhvhv_tripdata_2019-03.parquet",
    ]
    assert incremental.read_silver(spark, silver_dir, manifest).count() == 4
    assert incremental.load_pending(spark, landing, silver_dir, manifest) == []

    # A corrected delivery with fewer rows replaces the earlier one.
    time.sleep(0.01)
    _land_rideshare(landing, "fhvhv_tripdata_2019-03.parquet", _days(2019, 3, 9, 1))
    assert incremental.load_pending(spark, landing, silver_dir, manifest) == ["fhvhv_tripdata_2019-03.parquet"]
    rows = incremental.read_silver(spark, silver_dir, manifest).collect()
    assert sorted(r.pickup_datetime for r in rows if r.source_file.endswith("03.parquet")) == [dt.datetime(2019, 3, 9, 0)]
    assert len(rows) == 3

    # A delivery whose rows all fall outside the window hides its old rows.
    time.sleep(0.01)
    _land_rideshare(landing, "fhvhv_tripdata_2019-02.parquet", [dt.datetime(2018, 6, 1)])
    incremental.load_pending(spark, landing, silver_dir, manifest)
    assert incremental.read_silver(spark, silver_dir, manifest).count() == 1

    # A batch cut off after its data write (before the manifest) is simply redone.
    _land_rideshare(landing, "fhvhv_tripdata_2020-05.parquet", _days(2020, 5, 2, 3))
    pending = [(r.path, r.source_file, r.modified, r.size) for r in incremental.pending_files(spark, landing, manifest).collect()]
    incremental.write_files(spark, pending, silver_dir)
    assert incremental.load_pending(spark, landing, silver_dir, manifest) == ["fhvhv_tripdata_2020-05.parquet"]
    assert incremental.read_silver(spark, silver_dir, manifest).count() == 4


def test_silver_stream_resumes_without_duplicates(spark):
    landing = tempfile.mkdtemp(prefix="stream-")
    sink = fresh_location(spark, "stream-sink")
    checkpoint = fresh_location(spark, "stream-ckpt")

    def run():
        silver_stream.start_silver_sink(silver_stream.silver_stream(spark, landing), sink, checkpoint).awaitTermination()

    _land_rideshare(landing, "fhvhv_tripdata_2019-02.parquet", _days(2019, 2, 1, 3) + [dt.datetime(2019, 1, 31, 22)])
    run()
    _land_rideshare(landing, "fhvhv_tripdata_2019-01.parquet", _days(2019, 1, 15, 2))
    _land_rideshare(landing, "fhvhv_tripdata_2025-04.parquet", _days(2025, 4, 1, 2) + [None])
    run()
    run()
    stored = read_back(spark, sink)
    assert stored.columns == RIDESHARE.silver_columns
    assert sorted(r.pickup_datetime for r in stored.collect()) == _days(2019, 2, 1, 3) + _days(2025, 4, 1, 2)


def test_monthly_counts_keep_growing_with_late_rows(spark):
    yellow_dir, ride_dir = tempfile.mkdtemp(prefix="y-"), tempfile.mkdtemp(prefix="r-")
    folders = {
        "yellow": monthly_counts.LandingFolder(yellow_dir, YELLOW),
        "rideshare": monthly_counts.LandingFolder(ride_dir, RIDESHARE),
    }
    table_dir = fresh_location(spark, "counts")
    checkpoint = fresh_location(spark, "counts-ckpt")

    def run():
        counts = monthly_counts.monthly_counts(monthly_counts.study_trip_stream(spark, folders))
        monthly_counts.start_monthly_counts(counts, table_dir, checkpoint).awaitTermination()
        return {(r.year, r.month, r.mode): r["count"] for r in read_back(spark, table_dir).collect()}

    _land_yellow(yellow_dir, "yellow_tripdata_2019-02.parquet", _days(2019, 2, 2, 4))
    _land_rideshare(ride_dir, "fhvhv_tripdata_2019-02.parquet", _days(2019, 2, 2, 2))
    assert run() == {(2019, 2, "yellow"): 4, (2019, 2, "rideshare"): 2}
    # A late 2025 file for yellow carries stray February 2019 rows: they still count.
    _land_yellow(yellow_dir, "yellow_tripdata_2025-01.parquet", _days(2025, 1, 3, 1) + _days(2019, 2, 9, 2))
    assert run() == {(2019, 2, "yellow"): 6, (2019, 2, "rideshare"): 2, (2025, 1, "yellow"): 1}
    assert run() == {(2019, 2, "yellow"): 6, (2019, 2, "rideshare"): 2, (2025, 1, "yellow"): 1}


def test_incremental_batch_survives_type_drift_between_years(spark):
    landing = tempfile.mkdtemp(prefix="drift-landing-")
    silver_dir = fresh_location(spark, "drift-silver")
    manifest = fresh_location(spark, "drift-manifest")
    _land_rideshare(landing, "fhvhv_tripdata_2025-02.parquet", _days(2025, 2, 1, 2))
    n = 3
    old = pa.table(
        {
            "pickup_datetime": pa.array(_days(2019, 5, 1, n), pa.timestamp("us")),
            "dropoff_datetime": pa.array(_days(2019, 5, 1, n), pa.timestamp("us")),
            "PULocationID": pa.array([5] * n, pa.int64()),
            "DOLocationID": pa.array([6] * n, pa.int64()),
            "trip_miles": pa.array([2] * n, pa.int64()),
            "base_passenger_fare": pa.array([9.5] * n, pa.float64()),
            "tips": pa.array([0] * n, pa.int64()),
        }
    )
    pq.write_table(old, os.path.join(landing, "fhvhv_tripdata_2019-05.parquet"))
    loaded = incremental.load_pending(spark, landing, silver_dir, manifest)
    assert loaded == ["fhvhv_tripdata_2019-05.parquet", "fhvhv_tripdata_2025-02.parquet"]
    rows = incremental.read_silver(spark, silver_dir, manifest)
    assert dict(rows.dtypes)["trip_distance"] == "double"
    got = rows.collect()
    assert len(got) == 5
    assert sorted(r.trip_distance for r in got if r.trip_distance is not None) == [2.0, 2.0, 2.0]


def test_silver_stream_keeps_polling_until_stopped(spark):
    landing = tempfile.mkdtemp(prefix="poll-")
    sink = fresh_location(spark, "poll-sink")
    checkpoint = fresh_location(spark, "poll-ckpt")
    query = silver_stream.start_silver_sink(
        silver_stream.silver_stream(spark, landing), sink, checkpoint, available_now=False, processing_time="1 second"
    )
    try:
        _land_rideshare(landing, "fhvhv_tripdata_2020-07.parquet", _days(2020, 7, 4, 2))
        query.processAllAvailable()
        _land_rideshare(landing, "fhvhv_tripdata_2020-08.parquet", _days(2020, 8, 4, 3))
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_back(spark, sink).count() == 5


def test_incremental_silver_is_empty_until_a_row_falls_in_the_window(spark):
    landing = tempfile.mkdtemp(prefix="empty-landing-")
    silver_dir = fresh_location(spark, "empty-silver")
    manifest = fresh_location(spark, "empty-manifest")
    _land_rideshare(landing, "fhvhv_tripdata_2021-06.parquet", _days(2021, 6, 1, 2))
    assert incremental.load_pending(spark, landing, silver_dir, manifest) == ["fhvhv_tripdata_2021-06.parquet"]
    empty = incremental.read_silver(spark, silver_dir, manifest)
    assert empty.count() == 0 and empty.columns == RIDESHARE.silver_columns + ["source_file"]
    _land_rideshare(landing, "fhvhv_tripdata_2020-06.parquet", _days(2020, 6, 1, 2))
    incremental.load_pending(spark, landing, silver_dir, manifest)
    assert incremental.read_silver(spark, silver_dir, manifest).count() == 2
