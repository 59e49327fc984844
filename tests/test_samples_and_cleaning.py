"""The weighted sample restores totals, and rows left out of clean silver bear the first fitting reason."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tests.compare import bag
from tripmarts import jobs
from tripmarts.plans import cleaning, samples
from tripmarts.sources.feeds import RIDESHARE


def test_sample_weights_add_up_to_the_trips(spark, sf001):
    sample = jobs.notebook_sample(spark, sf001)
    totals = {tuple(r)[:3]: r["count"] for r in jobs.trips_by_period(spark, sf001).collect()}
    drawn = Counter((r["year"], r["month"], r["mode"]) for r in sample.collect())
    assert drawn == {k: -(-n // 100) for k, n in totals.items()}
    weights = {tuple(r)[:3]: r["sum(weight)"] for r in sample.groupBy("year", "month", "mode").sum("weight").collect()}
    assert all(abs(weights[k] - n) < 1e-6 for k, n in totals.items())
    assert sum(n > 1 for n in drawn.values()) > 10


def test_sample_depends_on_rows_and_seed_alone(spark):
    start = dt.datetime(2020, 5, 1)
    rows = [(start + dt.timedelta(minutes=i), i % 7, "yellow") for i in range(2_000)] + [(start, 1, "rideshare")] * 3_000
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pu_location_id int, mode string")
    draw = lambda df, **more: bag(samples.stratified_sample(df, **more).collect())
    first = draw(trips)
    assert sum(first.values()) == 50 and first == draw(trips.orderBy("pu_location_id").repartition(5))
    assert first != draw(trips, seed=1)
    assert all(n == 1 for row, n in first.items() if row[2] == "yellow")


def test_rows_are_left_out_under_the_first_reason(spark):
    noon = dt.datetime(2020, 1, 1, 12)
    later = noon + dt.timedelta(minutes=9)
    # Made-up rides: fare, dropoff, driver pay (which only tells raw rows apart).
    rides = [(10.0, later, 1.0), (10.0, later, 1.0), (10.0, later, 2.0), (10.0, later, 3.0), (-10.0, later, 1.0), (-10.0, noon, 1.0), (5.0, None, 1.0), (None, later, 1.0), (None, later, 1.0)]
    raw = spark.createDataFrame(
        [(noon, d, 1, 2, 3.0, fare, 0.0, pay) for fare, d, pay in rides],
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, trip_miles double, base_passenger_fare double, tips double, driver_pay double",
    )
    rows = cleaning.judged_rows([raw], RIDESHARE).collect()
    assert Counter((r["fare_amount"], r["reason"]) for r in rows) == {
        (10.0, None): 2, (10.0, "repeat"): 1, (10.0, "refunded"): 1, (-10.0, "refund"): 1, (-10.0, "no_duration"): 1,
        (5.0, "no_duration"): 1, (None, None): 1, (None, "repeat"): 1,
    }
