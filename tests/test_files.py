"""File behavior: drifting schemas, missing months, misfiled rows, CSV text, overwrite."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmarts.operators.conform import conform
from tripmarts.plans import marts as M
from tripmarts.sources import files
from tripmarts.sources.feeds import RIDESHARE, YELLOW
from tripmarts.sources.sinks import SplitSize, fresh_location, read_back, write_table
from tripmarts.sources.tables import read_zone_csv, zone_dimension


def _yellow_file(folder, name, pickups, passenger_type, extra=False, reverse=False):
    n = len(pickups)
    cols = {
        "tpep_pickup_datetime": pa.array(pickups, pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array(pickups, pa.timestamp("us")),
        "passenger_count": pa.array([1] * n, passenger_type),
        "trip_distance": pa.array([1.5] * n, pa.float64()),
        "PULocationID": pa.array([7] * n, pa.int64()),
        "DOLocationID": pa.array([8] * n, pa.int64()),
        "payment_type": pa.array([1] * n, pa.int64()),
        "fare_amount": pa.array([-3.0] * n, pa.float64()),
        "tip_amount": pa.array([0.0] * n, pa.float64()),
        "total_amount": pa.array([-3.0] * n, pa.float64()),
    }
    if extra:
        cols["airport_fee"] = pa.array([1.75] * n, pa.float64())
    names = list(cols)[::-1] if reverse else list(cols)
    pq.write_table(pa.table({k: cols[k] for k in names}), os.path.join(folder, name))


def _rideshare_file(folder, name, pickups):
    n = len(pickups)
    pq.write_table(
        pa.table(
            {
                "pickup_datetime": pa.array(pickups, pa.timestamp("us")),
                "dropoff_datetime": pa.array(pickups, pa.timestamp("us")),
                "PULocationID": pa.array([1] * n, pa.int64()),
                "DOLocationID": pa.array([2] * n, pa.int64()),
                "trip_miles": pa.array([2.0] * n, pa.float64()),
                "base_passenger_fare": pa.array([9.0] * n, pa.float64()),
                "tips": pa.array([0.0] * n, pa.float64()),
            }
        ),
        os.path.join(folder, name),
    )


def test_drifting_vintages_are_read_per_group(spark):
    folder = tempfile.mkdtemp(prefix="drift-")
    t = dt.datetime(2019, 3, 1, 10)
    _yellow_file(folder, "yellow_tripdata_2019-03.parquet", [t, t, None], pa.float64())
    _yellow_file(folder, "yellow_tripdata_2025-01.parquet", [dt.datetime(2025, 1, 2)], pa.int64(), extra=True, reverse=True)
    with pytest.raises(Exception):
        spark.read.parquet(files.monthly_pattern(folder, YELLOW.file_prefix)).select("passenger_count").collect()
    years = files.delivery_years(spark, folder, YELLOW.file_prefix)
    assert years == [2019, 2025]
    df = files.read_drift_safe(spark, files.year_groups(folder, YELLOW.file_prefix, years + [2020]), lambda d: conform(d, YELLOW))
    assert df.columns == YELLOW.silver_columns
    assert dict(df.dtypes)["passenger_count"] == "double"
    assert sorted(r.passenger_count for r in df.collect()) == [1.0, 1.0, 1.0, 1.0]


def test_missing_months_are_skipped_and_files_count_under_their_names(spark):
    folder = tempfile.mkdtemp(prefix="monthly-")
    _rideshare_file(folder, "fhvhv_tripdata_2019-02.parquet", [dt.datetime(2019, 1, 31, 23), dt.datetime(2019, 2, 3)])
    _rideshare_file(folder, "fhvhv_tripdata_2019-03.parquet", [dt.datetime(2020, 3, 1)])
    _rideshare_file(folder, "fhvhv_tripdata_2025-01.parquet", [dt.datetime(2025, 1, 1)] * 3)
    counts = files.rows_per_file(files.read_monthly_files(spark, folder, RIDESHARE.file_prefix, (2019, 2020, 2025)))
    assert [tuple(r) for r in counts.collect()] == [(2019, 2, 2), (2019, 3, 1), (2025, 1, 3)]
    assert files.rows_per_file(files.read_monthly_files(spark, folder, RIDESHARE.file_prefix, (2021,))).count() == 0
    with pytest.raises(FileNotFoundError):
        files.read_monthly_files(spark, folder, YELLOW.file_prefix, (2019,))


def test_a_misfiled_row_counts_under_its_own_pickup(spark):
    folder = tempfile.mkdtemp(prefix="misfiled-")
    _rideshare_file(folder, "fhvhv_tripdata_2019-03.parquet", [dt.datetime(2019, 3, 5), dt.datetime(2020, 7, 1)])
    silver = conform(files.read_glob(spark, files.monthly_pattern(folder, RIDESHARE.file_prefix)), RIDESHARE)
    trips = M.trips_with_mode({"rideshare": silver})
    got = [(r.year, r.month, r["count"]) for r in M.trips_by_period(trips).collect()]
    assert got == [(2019, 3, 1), (2020, 7, 1)]


def test_zone_csv_keeps_text_and_reads_empty_as_null(spark):
    folder = tempfile.mkdtemp(prefix="zones-")
    path = os.path.join(folder, "taxi_zone_lookup.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('"LocationID","Borough","Zone","service_zone"\n')
        fh.write('1,"Southport ","Käse, Ufer",Boro Zone\n')
        fh.write('2,,Nowhere,\n')
        fh.write('264,Unknown,NV,N/A\n')
        fh.write('265,N/A,NA,N/A\n')
    got = [tuple(r) for r in zone_dimension(read_zone_csv(spark, path)).collect()]
    assert got == [(1, "Southport "), (2, None), (264, "Unknown"), (265, "N/A")]


def test_a_non_integer_zone_id_is_an_error(spark):
    zones = spark.createDataFrame([("12a", "Queens")], "LocationID string, Borough string")
    with pytest.raises(Exception):
        zone_dimension(zones).collect()


def test_overwrite_replaces_rather_than_appends(spark):
    path = fresh_location(spark, "overwrite-test")
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    write_table(df, path)
    write_table(df, path)
    assert read_back(spark, path).count() == 5


def test_split_cap_applies_to_the_write_and_is_restored(spark, sf001):
    from tripmarts.plans import pipeline
    from tripmarts.sources.tables import RawTables

    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    path = fresh_location(spark, "split-cap")
    df = pipeline.silver_rideshare(RawTables.load(spark, sf001))
    n = pipeline.build_table(df, path, split_bytes=pipeline.RIDESHARE_SPLIT_BYTES)
    assert spark.conf.get(key) == before
    assert n == df.count()


def test_a_small_split_cap_makes_more_read_tasks(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(0, 200_000, 1, 1).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
    rows.write.option("parquet.block.size", 1 << 20).parquet(path)
    tasks = {}
    for cap in (None, 1 << 20):
        with SplitSize(spark, cap):
            tasks[cap] = spark.read.parquet(path).rdd.getNumPartitions()
    assert tasks[1 << 20] > tasks[None]


def test_casts_are_strict_even_without_ansi(spark):
    zones = spark.createDataFrame([("12a", "Queens")], "LocationID string, Borough string")
    big = spark.createDataFrame([(2**40,)], "PULocationID bigint")
    saved = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="cannot cast"):
            zone_dimension(zones).collect()
        from tripmarts.functions.casts import strict_cast

        with pytest.raises(Exception, match="cannot cast"):
            big.select(strict_cast(F.col("PULocationID"), "int", "PULocationID")).collect()
        ok = spark.createDataFrame([(" 7",), (None,)], "LocationID string")
        assert [r[0] for r in ok.select(strict_cast(F.col("LocationID"), "int", "LocationID")).collect()] == [7, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", saved)


def test_delivery_layout_reads_years_apart_and_names_files(spark):
    from tripmarts.plans import quality
    from tripmarts.sources.tables import RawTables

    folder = tempfile.mkdtemp(prefix="deliveries-")
    _yellow_file(folder, "yellow_tripdata_2019-03.parquet", [dt.datetime(2019, 3, 1), dt.datetime(2019, 2, 28)], pa.float64())
    _yellow_file(folder, "yellow_tripdata_2025-01.parquet", [dt.datetime(2025, 1, 2)], pa.int64(), extra=True)
    _rideshare_file(folder, "fhvhv_tripdata_2019-02.parquet", [dt.datetime(2019, 2, 3)])
    with open(os.path.join(folder, "taxi_zone_lookup.csv"), "w") as fh:
        fh.write("LocationID,Borough,Zone,service_zone\n7,Queens,Somewhere,Boro Zone\n")
    raw = RawTables.from_deliveries(spark, folder)
    assert sorted(raw.trip_tables) == ["fhvhv_tripdata_2019", "yellow_tripdata_2019", "yellow_tripdata_2025"]
    assert pipeline_silver_count(raw) == 4
    got = {r.source_file: (r.rows, r.outside_month) for r in quality.misfiled_trips(
        {"yellow": [(df, "tpep_pickup_datetime") for df in raw.yellow_vintages]}
    ).collect()}
    assert got == {"yellow_tripdata_2019-03.parquet": (2, 1), "yellow_tripdata_2025-01.parquet": (1, 0)}


def pipeline_silver_count(raw):
    from tripmarts.plans import pipeline

    return pipeline.silver_yellow(raw).count() + pipeline.silver_rideshare(raw).count()


def test_one_group_per_file(spark):
    folder = tempfile.mkdtemp(prefix="per-file-")
    _yellow_file(folder, "yellow_tripdata_2019-03.parquet", [dt.datetime(2019, 3, 1)], pa.float64())
    _yellow_file(folder, "yellow_tripdata_2019-04.parquet", [dt.datetime(2019, 4, 1)], pa.int64())
    groups = files.file_groups(spark, folder, YELLOW.file_prefix)
    assert len(groups) == 2
    df = files.read_drift_safe(spark, groups, lambda d: conform(d, YELLOW))
    assert sorted(r.passenger_count for r in df.collect()) == [1.0, 1.0]
