"""A 27-trip fixture pinning boundaries, NULLs, duplicates and rounding ties."""

from __future__ import annotations

import datetime as dt

import pytest

from tripmarts.plans import marts as M
from tripmarts.plans import pipeline
from tripmarts.sources.tables import RawTables, zone_dimension

YELLOW_COLS = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count {pc}, "
    "trip_distance double, PULocationID bigint, DOLocationID bigint, payment_type bigint, "
    "fare_amount double, tip_amount double, total_amount double, source_file string"
)
RIDESHARE_COLS = (
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, "
    "trip_miles double, base_passenger_fare double, tips double, source_file string"
)


def _t(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def _yellow(pickup, loc):
    p = _t(pickup)
    drop = None if p is None else p + dt.timedelta(minutes=10)
    return (p, drop, 1, 2.5, loc, 1, 1, 10.0, 1.0, 11.0, "yellow_tripdata_x.parquet")


def _ride(pickup, loc):
    p = _t(pickup)
    return (p, p + dt.timedelta(minutes=10), loc, 1, 2.5, 10.0, 1.0, "fhvhv_tripdata_x.parquet")


@pytest.fixture(scope="module")
def raw(spark):
    old = [
        _yellow("2001-01-01 00:00:00", 1),
        _yellow("2019-01-31 23:59:59", 1),
        _yellow("2019-02-01 00:00:00", 1),
        _yellow("2020-03-08 02:30:00", 1),
        _yellow("2020-12-31 23:59:59", None),
        _yellow("2021-01-01 00:00:00", 1),
        _yellow(None, 1),
    ]
    new = [_yellow("2025-12-31 23:59:59", 999), _yellow("2058-01-01 00:00:00", 1)]
    old_df = spark.createDataFrame([r[:2] + (float(r[2]),) + r[3:] for r in old], YELLOW_COLS.format(pc="double"))
    new_df = spark.createDataFrame(new, YELLOW_COLS.format(pc="bigint"))
    rides = [_ride("2019-06-01 18:00:00", 2)] * 2 + [_ride("2020-06-01 04:00:00", 3)] + [
        _ride("2025-01-01 00:00:00", 2)
    ] * 15
    ride_df = spark.createDataFrame(rides, RIDESHARE_COLS)
    zones = spark.createDataFrame(
        [("1", "Manhattan"), ("2", "Queens"), ("3", "N/A"), ("4", "Bronx")], "LocationID string, Borough string"
    )
    return RawTables((old_df, new_df), (ride_df,), zones)


@pytest.fixture(scope="module")
def trips(raw):
    return M.trips_with_mode({"yellow": pipeline.silver_yellow(raw), "rideshare": pipeline.silver_rideshare(raw)})


def test_silver_counts(raw):
    assert pipeline.silver_yellow(raw).count() == 4
    assert pipeline.silver_rideshare(raw).count() == 18


def test_period_and_hour_marts(trips):
    assert M.trips_by_period(trips).count() == 7
    hours = {(r.hour, r.mode): r["count"] for r in M.trips_by_hour(trips).collect()}
    assert len(hours) == 6
    # 02:30 on the spring daylight-saving day stays in hour 2 (session zone is New York).
    assert hours[(2, "yellow")] == 1


def test_zone_mart_drops_null_and_unknown_zones(raw, trips):
    got = [tuple(r) for r in M.trips_by_zone(trips, zone_dimension(raw.zones)).collect()]
    assert got == [("Manhattan", "yellow", 2), ("N/A", "rideshare", 1), ("Queens", "rideshare", 17)]


def test_mode_shift_rounds_before_subtracting(trips):
    got = [tuple(r) for r in M.mode_shift_yoy(trips).collect()]
    assert got == [
        (2019, "rideshare", 2, 66.7, None),
        (2019, "yellow", 1, 33.3, None),
        (2020, "rideshare", 1, 33.3, -33.4),
        (2020, "yellow", 2, 66.7, 33.4),
        (2025, "rideshare", 15, 93.8, 60.5),
        (2025, "yellow", 1, 6.3, -60.4),
    ]


def test_single_pass_marts_equal_separate_marts(raw, trips):
    zones = zone_dimension(raw.zones)
    stacked = M.marts_single_scan(trips, zones)
    by_mart = {}
    for r in stacked.collect():
        by_mart.setdefault(r.mart, set()).add(tuple(r))
    assert {(r.year, r.month, r.mode, r["count"]) for r in M.trips_by_period(trips).collect()} == {
        (t[1], t[2], t[5], t[6]) for t in by_mart["trips_by_period"]
    }
    assert {tuple(r) for r in M.trips_by_zone(trips, zones).collect()} == {
        (t[4], t[5], t[6]) for t in by_mart["trips_by_zone"]
    }
    assert {tuple(r) for r in M.mode_shift_yoy(trips).collect()} == {
        (t[1], t[5], t[6], t[7], t[8]) for t in by_mart["mode_shift_yoy"]
    }


def test_duplicate_zone_key_counts_twice(spark, trips):
    zones = zone_dimension(
        spark.createDataFrame([("2", "Queens"), ("2", "Queens")], "LocationID string, Borough string")
    )
    got = [tuple(r) for r in M.trips_by_zone(trips, zones).collect()]
    assert got == [("Queens", "rideshare", 34)]


def test_asking_for_a_one_feed_column_is_an_error(raw):
    with pytest.raises(Exception):
        M.trips_with_mode(
            {"yellow": pipeline.silver_yellow(raw), "rideshare": pipeline.silver_rideshare(raw)},
            ("pickup_datetime", "total_amount"),
        ).columns
