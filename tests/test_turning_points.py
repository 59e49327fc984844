"""Bootstrap bounds and the causes of a share change, on real and made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tests.conftest import duck
from tripmarts import jobs
from tripmarts.plans import turning_points
from tripmarts.plans.sql import with_shared_definitions

MONTHS, DAYS = {2019: 11, 2020: 12, 2025: 12}, {2019: 334, 2020: 366, 2025: 365}


def test_recovery_bounds_match_an_independent_bootstrap(spark, sf001):
    rows = duck(sf001).execute(
        with_shared_definitions("SELECT mode, year(pickup_datetime), CAST(pickup_datetime AS DATE), COUNT(*) FROM study_trips GROUP BY 1, 2, 3")
    ).fetchall()
    rng = np.random.default_rng(1)
    sums, totals = {}, {}
    for mode in ("yellow", "rideshare"):
        for year, days in DAYS.items():
            counts = np.zeros(days, dtype=np.int64)
            found = [r[3] for r in rows if r[:2] == (mode, year)]
            counts[: len(found)] = found
            totals[mode, year] = counts.sum()
            sums[mode, year] = counts[rng.integers(0, days, (20_000, days))].sum(axis=1)
    got = [tuple(r) for r in jobs.recovery_intervals(spark, sf001).collect()]
    assert [g[:2] for g in got] == [(2020, "rideshare"), (2020, "yellow"), (2025, "rideshare"), (2025, "yellow")]
    for year, mode, pct, low, high in got:
        scale = 100 * 11 / MONTHS[year]
        assert abs(pct - scale * totals[mode, year] / totals[mode, 2019]) < 1e-9
        want = np.percentile(scale * sums[mode, year] / sums[mode, 2019], [2.5, 97.5])
        assert np.allclose([low, high], want, rtol=0.02)
    assert got == [tuple(r) for r in jobs.recovery_intervals(spark, sf001).collect()]


def test_a_mode_without_a_baseline_has_no_interval(spark):
    trips = [(dt.datetime(2019, 3, 1), "yellow"), (dt.datetime(2020, 3, 1), "yellow"), (dt.datetime(2020, 3, 1), "rideshare")]
    frame = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, mode string")
    rows = turning_points.recovery_intervals(frame, repetitions=300).collect()
    assert [(r["year"], r["mode"]) for r in rows] == [(2020, "yellow")] and rows[0]["low_pct"] == 0.0


def test_growth_and_switching_add_up(spark):
    def trips(year: int, zone: int | None, yellow: int, rideshare: int):
        return [(dt.datetime(year, 3, 1), zone, m) for m, n in (("yellow", yellow), ("rideshare", rideshare)) for _ in range(n)]

    # Riders of zone 1 switch, zone 2 closes, and trips without a zone appear.
    rows = trips(2019, 1, 3, 1) + trips(2019, 2, 4, 0) + trips(2020, 1, 1, 1) + trips(2020, None, 0, 2)
    frame = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pu_location_id int, mode string")
    (row,) = turning_points.share_change_causes(frame).collect()
    assert row["year"] == 2020 and abs(row["change_pts"] - 62.5) < 1e-9
    assert abs(row["switching_pts"] - 12.5) < 1e-9 and abs(row["growth_pts"] - 50.0) < 1e-9
