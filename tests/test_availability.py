"""Nearest offers, idle stretches and collapse dates on a few made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
import random

from tripmarts.functions.calendar import StudyWindow
from tripmarts.operators.nearest import nearest_in_time
from tripmarts.plans import availability, turning_points

NOON = dt.datetime(2020, 3, 8, 12)
TRIP = "pickup_datetime timestamp_ntz, pu_location_id int, do_location_id int, fare_amount double"


def _at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def test_nearest_offer_prefers_earlier_then_cheaper_and_counts_ten_minutes(spark):
    yellow = [(_at(0), 1, 2, 9.0), (_at(0), 1, 2, 9.0), (_at(25), 1, 2, 8.0), (_at(5000), 1, 2, None), (_at(0), 2, 1, 7.0), (_at(0), 264, 2, 6.0), (_at(0), None, 2, 5.0)]
    offers = [(_at(-10), 1, 2, 4.0), (_at(-10), 1, 2, 3.0), (_at(10), 1, 2, 1.0), (_at(1), 1, 2, None), (_at(36), 1, 2, 2.0), (_at(0), 264, 2, 1.0)]
    found = availability.nearest_offer(spark.createDataFrame(yellow, TRIP), spark.createDataFrame(offers, TRIP)).collect()
    got = sorted(((r["yellow_fare"] or 0.0, r["offer_pickup"], r["offer_fare"], r["alternative"]) for r in found), key=str)
    assert got == [
        (0.0, _at(36), 2.0, False), (5.0, None, None, False), (6.0, None, None, False), (7.0, None, None, False),
        (8.0, _at(36), 2.0, False), (9.0, _at(-10), 3.0, True), (9.0, _at(-10), 3.0, True),
    ]


def test_nearest_in_time_matches_a_full_search(spark):
    """Random times around a clock change, many equal, over days with and without other rows."""
    rng = random.Random(4)
    moment = lambda: NOON + dt.timedelta(hours=rng.choice([0, 1, 2, 30, -11, -9, 400]), seconds=rng.randint(0, 40) * 90)
    rows = [(i, rng.choice(["a", "b", None]), moment()) for i in range(300)]
    others = [(rng.choice(["a", "c", "b"]), moment(), rng.randint(0, 9)) for _ in range(60)]
    left = spark.createDataFrame(rows, "hour int, key string, at timestamp_ntz")
    right = spark.createDataFrame(others, "key string, at timestamp_ntz, value int")
    got = {r["hour"]: r["nearest"] and tuple(r["nearest"]) for r in nearest_in_time(left, right, "key", "at", ("value",)).collect()}
    for i, key, at in rows:
        mine = [(abs(a - at), a, v) for k, a, v in others if k == key]
        assert got[i] == (min(mine)[1:] if mine else None)


def test_idle_stretches_span_days_years_and_unserved_zones(spark):
    window = StudyWindow((2019, 2020), "2019-12-30 00:00:00")
    day = lambda *a: dt.datetime(*a)
    pickups = [day(2019, 12, 30, 6), day(2019, 12, 30, 18), day(2019, 12, 30, 18), day(2019, 12, 31, 6), day(2019, 12, 31, 18)]
    trips = spark.createDataFrame([(t, z, "yellow") for t in pickups for z in (1, 264, 9)], "pickup_datetime timestamp_ntz, pu_location_id int, mode string")
    zones = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (264, "Unknown")], "location_id int, Borough string")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in availability.idle_stretches(trips, zones, window).collect()}
    assert len(rows) == 2 * 2 * 2
    assert rows[2019, "yellow", 1] == (pickups[0], pickups[1], 12.0)
    assert rows[2019, "yellow", 2] == (day(2019, 12, 30), day(2020, 1, 1), 48.0)
    assert rows[2020, "rideshare", 1] == (day(2020, 1, 1), day(2021, 1, 1), 366 * 24.0)


def test_collapse_date_is_the_earliest_peak_of_the_surplus(spark):
    def trips(days: list[int], zone: int | None):
        return [(dt.datetime(2020, 1, 1, 23, 59) + dt.timedelta(days=d), zone, "yellow") for d in days]

    # Zone 1 never runs ahead of an even spread, zone 2 has all trips on the last day, zone 3 one on the first.
    even = [60, 121] + [365] * 4
    frame = spark.createDataFrame(trips(even, 1) + trips([365], 2) + trips([0], 3) + trips([5], None), "pickup_datetime timestamp_ntz, pu_location_id int, mode string")
    rows = [tuple(r) for r in turning_points.collapse_dates(frame).collect()]
    assert rows == [(3, "yellow", dt.date(2020, 1, 2), 1.0, 0.0)]
    # Two trips by day 10 are as far ahead of an even spread of six as three by day 71.
    tied = spark.createDataFrame(trips([9, 9, 70] + [365] * 3, 1), frame.schema)
    assert [tuple(r) for r in turning_points.collapse_dates(tied).collect()] == [(1, "yellow", dt.date(2020, 1, 11), 0.2, 4 / 356)]
    burst = spark.createDataFrame(trips([0, 61, 200], 1), "pickup_datetime timestamp_ntz, pu_location_id int, mode string")
    # After day 1: 1/1 - 1/122; after day 62: 2 - 62/122, the peak.
    assert turning_points.collapse_dates(burst).first()["collapse_date"] == dt.date(2020, 3, 3)
