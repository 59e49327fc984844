"""Comparisons between modes and years on a few made-up rows with known answers."""

from __future__ import annotations

import datetime as dt

from tripmarts.plans import comparisons

NOON = dt.datetime(2020, 6, 1, 12)


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_tips_are_compared_as_sums(spark):
    amounts = [(10.0, 2.0), (0.0, 1.0), (-5.0, -0.5), (None, 9.0), (9.0, None)]
    trips = spark.createDataFrame([(NOON, "yellow", *a) for a in amounts] + [(NOON, "rideshare", 0.0, 3.0)], "pickup_datetime timestamp_ntz, mode string, fare_amount double, tip_amount double")
    assert _rows(comparisons.tip_rate_by_mode(trips)) == [(2020, "rideshare", 1, 0.0, 3.0, None), (2020, "yellow", 3, 5.0, 2.5, 50.0)]


def test_airport_zones_count_once_however_often_they_are_listed(spark):
    trips = spark.createDataFrame([(NOON, z, m) for z, m in [(1, "yellow"), (1, "rideshare"), (1, "rideshare"), (2, "yellow"), (None, "yellow")]], "pickup_datetime timestamp_ntz, pu_location_id int, mode string")
    zones = spark.createDataFrame([("1", "Airport"), ("1", "Airport"), ("2", "airport"), ("3", None)], "LocationID string, service_zone string")
    assert _rows(comparisons.airport_pickup_share(trips, zones)) == [(2020, "rideshare", 2, 66.7), (2020, "yellow", 1, 33.3)]


def test_routes_count_only_where_both_modes_served_them(spark):
    rides = [("yellow", 1, 2, 10.0), ("yellow", 1, 2, 30.0), ("rideshare", 1, 2, 12.0), ("rideshare", 1, 2, 18.0), ("yellow", 2, 1, 99.0), ("yellow", 264, 1, 5.0), ("rideshare", 264, 1, 5.0), ("yellow", 1, 2, None)]
    trips = spark.createDataFrame([(NOON, *r) for r in rides], "pickup_datetime timestamp_ntz, mode string, pu_location_id int, do_location_id int, fare_amount double")
    assert _rows(comparisons.same_route_fare_gap(trips)) == [(2020, 1, 2, 40.0, 30.0, 0.75)]


def test_peak_counts_trips_up_to_their_dropoff(spark):
    # Minutes after noon; the third trip starts as the first ends, and one lasts into another day.
    spans = [(0, 10), (5, 90), (10, 20), (70, 2000), (80, 81), (30, 30), (40, None)]
    at = lambda m: None if m is None else NOON + dt.timedelta(minutes=m)
    trips = spark.createDataFrame([(at(a), at(b), "yellow") for a, b in spans], "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, mode string")
    assert _rows(comparisons.peak_trips_in_progress(trips)) == [(2020, "yellow", 3, at(80))]
    assert _rows(comparisons.peak_trips_in_progress(trips.where("pickup_datetime < '2020-06-01 13:00:00'"))) == [(2020, "yellow", 2, at(5))]


def test_shape_change_does_not_depend_on_volume(spark):
    day = [dt.datetime(2019, 6, 3, 8), dt.datetime(2020, 6, 1, 8)]  # both Mondays
    rows = [(day[0], 1, "yellow"), (day[0], None, "yellow")] + [(day[1], None, "yellow")] * 4
    trips = spark.createDataFrame(rows + [(day[1], 1, "rideshare")], "pickup_datetime timestamp_ntz, pu_location_id int, mode string")
    assert _rows(comparisons.shape_change(trips)) == [("yellow", "hour", 2020, 0.0), ("yellow", "pickup_zone", 2020, 50.0), ("yellow", "weekday", 2020, 0.0)]
