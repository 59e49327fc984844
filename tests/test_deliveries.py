"""Jobs over monthly files, stored tables and streams, on small made-up deliveries."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tripmarts import jobs
from tripmarts.plans import findings, pipeline
from tripmarts.sources.feeds import RIDESHARE_RAW_SCHEMA
from tripmarts.sources.files import delivered_row_counts
from tripmarts.sources.sinks import read_back
from tripmarts.sources.tables import RawTables, read_zone_csv, zone_dimension
from tripmarts.streaming.silver_stream import silver_stream, start_silver_sink


def rideshare(spark, pickups):
    df = spark.createDataFrame([(p, 1) for p in pickups], "p timestamp_ntz, z bigint")
    named = {"pickup_datetime": F.col("p"), "dropoff_datetime": F.col("p"), "PULocationID": F.col("z"), "DOLocationID": F.col("z")}
    return df.select([named.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RIDESHARE_RAW_SCHEMA])


@pytest.fixture(scope="module")
def deliveries(spark, sf001, tmp_path_factory):
    """Yellow and rideshare files of 2019, 2020 and 2025, each year's rows of the tables in one month's file."""
    folder = tmp_path_factory.mktemp("deliveries")
    for table, prefix, years in (
        ("yellow_trips_old", "yellow", (2019, 2020)),
        ("yellow_trips_new", "yellow", (2025,)),
        ("rideshare_trips", "fhvhv", (2019, 2020, 2025)),
    ):
        df = spark.read.parquet(f"{sf001}/{table}.parquet")
        for year in years:
            part = str(folder / f"{prefix}-{year}")
            df.where(F.col("source_file").contains(f"_{year}-")).coalesce(1).write.parquet(part)
            (file,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
            os.link(f"{part}/{file}", folder / f"{prefix}_tripdata_{year}-03.parquet")
    spark.read.parquet(f"{sf001}/taxi_zones.parquet").toPandas().to_csv(folder / "taxi_zone_lookup.csv", index=False)
    return RawTables.from_deliveries(spark, str(folder))


def test_first_looks_agree_with_the_table_layout(spark, sf001, deliveries):
    assert jobs.study_window(spark, deliveries).count() == jobs.study_window(spark, sf001).count()
    for table in ("rideshare_trips", "yellow_trips_old"):
        mine, theirs = (jobs.table_profile(spark, r, table).collect() for r in (deliveries, sf001))
        assert sorted(mine) == sorted(theirs)
    diff = [sorted(jobs.vintage_schema_diff(spark, r).collect()) for r in (deliveries, sf001)]
    assert diff[0] == diff[1]
    with pytest.raises(ValueError, match="no table"):
        jobs.table_profile(spark, deliveries, "rideshare_tripz")


def test_ties_of_the_recovery_percent_round_up(spark):
    shift = spark.createDataFrame([(2019, "yellow", 36), (2025, "yellow", 189)], "year int, mode string, trips bigint")
    assert findings.recovery_vs_baseline(shift).collect()[1].recovery_pct == 481.3
    times = [dt.datetime(2019, 5, 1)] * 36 + [dt.datetime(2025, 5, 1)] * 189
    trips = spark.createDataFrame([(t, 1, "yellow") for t in times], "pickup_datetime timestamp_ntz, pu_location_id int, mode string")
    zones = spark.createDataFrame([(1, "North")], "location_id int, Borough string")
    assert findings.borough_recovery(trips, zones).first().recovery_pct == 481.3


def test_delivered_files_without_rows_count_zero(spark, tmp_path):
    for month, pickups in ((2, [dt.datetime(2019, 2, 3)]), (3, [])):
        part = str(tmp_path / f"m{month}")
        rideshare(spark, pickups).coalesce(1).write.parquet(part)
        (file,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        os.link(f"{part}/{file}", tmp_path / f"fhvhv_tripdata_2019-0{month}.parquet")
    counts = delivered_row_counts(spark, str(tmp_path), "fhvhv_tripdata", (2019,))
    assert [tuple(r) for r in counts.collect()] == [(2019, 2, 1), (2019, 3, 0)]


def test_zone_names_keep_their_quotes(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text('LocationID,Borough,Zone,service_zone\n1,"The ""Hub"", East",Z,S\n')
    assert zone_dimension(read_zone_csv(spark, str(path))).first().Borough == 'The "Hub", East'


def test_streams_take_files_with_an_old_modification_time(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for month, age in ((2, 0), (3, 30 * 86400)):
        part = str(tmp_path / f"m{month}")
        rideshare(spark, [dt.datetime(2019, month, 3)] * month).coalesce(1).write.parquet(part)
        (file,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        landed = landing / f"fhvhv_tripdata_2019-0{month}.parquet"
        os.link(f"{part}/{file}", landed)
        os.utime(landed, (time.time() - age, time.time() - age))
        sink, progress = str(tmp_path / "sink"), str(tmp_path / "progress")
        start_silver_sink(silver_stream(spark, str(landing)), sink, progress).awaitTermination()
    assert read_back(spark, sink).count() == 5


def test_reruns_replace_stored_tables_and_damage_is_found(spark, sf001):
    first, second = (set(jobs.silver_yellow(spark, sf001).inputFiles()) for _ in range(2))
    assert {os.path.dirname(f) for f in first} == {os.path.dirname(f) for f in second}
    assert not any(os.path.exists(f.removeprefix("file://")) for f in first)
    assert all(r.ok for r in jobs.mart_consistency_check(spark, sf001).collect())
    build = jobs.place(spark, sf001, "build")
    hours = pipeline.table_location(build, "trips_by_hour")
    damaged = spark.createDataFrame(read_back(spark, hours).limit(3).collect(), read_back(spark, hours).schema)
    damaged.write.mode("overwrite").parquet(hours)
    zones = zone_dimension(RawTables.load(spark, sf001).zones)
    checks = jobs.stored_marts_check(spark, build, zones).collect()
    assert [r.check for r in checks if not r.ok] == ["trips_by_hour_total"]
