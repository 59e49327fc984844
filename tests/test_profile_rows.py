"""The further views of the study trips on a few made-up rows with known answers."""

from __future__ import annotations

import datetime as dt

from tripmarts.plans import profiles

MONDAY_8AM = dt.datetime(2020, 6, 1, 8)
SUNDAY_11PM = dt.datetime(2020, 6, 7, 23)


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_busiest_zones_break_ties_by_id_and_count_missing_zones_in_the_total(spark):
    zones = [5, 5, 9, 3, None]
    trips = spark.createDataFrame([(MONDAY_8AM, z, "yellow") for z in zones], "pickup_datetime timestamp_ntz, pu_location_id int, mode string")
    got = _rows(profiles.busiest_pickup_zones(trips, 2))
    assert got == [(2020, "yellow", 1, 5, 2, 40.0), (2020, "yellow", 2, 3, 1, 20.0)]


def test_weeks_start_on_monday(spark):
    trips = spark.createDataFrame([(SUNDAY_11PM, "yellow"), (MONDAY_8AM, "yellow"), (MONDAY_8AM, "yellow")], "pickup_datetime timestamp_ntz, mode string")
    assert _rows(profiles.weekday_hour_profile(trips)) == [(1, 8, "yellow", 2), (7, 23, "yellow", 1)]


def test_monthly_recovery_compares_with_the_same_month(spark):
    months = [(2019, 5, "yellow", 200), (2020, 5, "yellow", 50), (2020, 1, "yellow", 7)]
    got = _rows(profiles.monthly_recovery_curve(spark.createDataFrame(months, "year int, month int, mode string, count bigint")))
    assert got == [
        (2019, 5, "yellow", 200, 200, 100.0),
        (2020, 1, "yellow", 7, None, None),
        (2020, 5, "yellow", 50, 200, 25.0),
    ]


def test_fare_per_mile_is_a_ratio_of_sums(spark):
    priced = [(1.0, 10.0), (3.0, 10.0), (0.0, 5.0), (2.0, -4.0), (None, 5.0)]
    trips = spark.createDataFrame([(MONDAY_8AM, "yellow", *p) for p in priced], "pickup_datetime timestamp_ntz, mode string, trip_distance double, fare_amount double")
    assert _rows(profiles.fare_per_mile_by_mode(trips)) == [(2020, "yellow", 2, 4.0, 20.0, 5.0)]


def test_borough_flows_leave_out_unknown_zones(spark):
    trips = spark.createDataFrame([(1, 2, "yellow"), (1, 2, "yellow"), (2, 1, "yellow"), (1, 99, "yellow")], "pu_location_id int, do_location_id int, mode string")
    zones = spark.createDataFrame([(1, "East"), (2, "West")], "location_id int, Borough string")
    assert _rows(profiles.borough_flows(trips, zones)) == [("East", "West", "yellow", 2), ("West", "East", "yellow", 1)]


def test_payment_mix_shares_add_up_within_a_year(spark):
    trips = spark.createDataFrame([(MONDAY_8AM, t) for t in (1, 1, 1, 2)], "pickup_datetime timestamp_ntz, payment_type bigint")
    assert _rows(profiles.yellow_payment_mix(trips)) == [(2020, 1, 3, 75.0), (2020, 2, 1, 25.0)]


def test_late_deliveries_are_those_of_a_later_month(spark):
    files = ["yellow_tripdata_2020-06.parquet", "yellow_tripdata_2020-07.parquet", "yellow_tripdata_2020-05.parquet"]
    trips = spark.createDataFrame([(MONDAY_8AM, "yellow", f) for f in files], "pickup_datetime timestamp_ntz, mode string, source_file string")
    assert _rows(profiles.late_deliveries_by_month(trips)) == [(2020, 6, "yellow", 3, 1)]


def test_durations_name_their_quantiles(spark):
    trips = [(MONDAY_8AM, MONDAY_8AM + dt.timedelta(minutes=m), "yellow") for m in range(1, 201)]
    df = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, mode string")
    got = profiles.trip_duration_by_mode(df, (0.5, 0.25, 0.99999)).collect()
    assert [r.asDict() for r in got] == [
        {"year": 2020, "mode": "yellow", "timed_trips": 200, "median_minutes": 100.0, "p25_minutes": 50.0, "p99_999_minutes": 200.0}
    ]
