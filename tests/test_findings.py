"""Findings on hand-made marts: ties, gaps, missing baselines and missing modes."""

from __future__ import annotations

from tripmarts.operators.relational import with_change
from tripmarts.plans import findings


def test_change_skips_a_missing_year(spark):
    yearly = spark.createDataFrame(
        [(2019, "yellow", 30.0), (2025, "yellow", 20.0), (2020, "rideshare", 50.0)], "year int, mode string, pct double"
    )
    got = {(r.year, r.mode): r.chg for r in with_change(yearly, "pct", ["mode"], "year", "chg").collect()}
    assert got == {(2019, "yellow"): None, (2025, "yellow"): -10.0, (2020, "rideshare"): None}


def test_peak_and_trough_ties_go_to_the_earliest_hour(spark):
    by_hour = spark.createDataFrame(
        [(3, "yellow", 5), (1, "yellow", 9), (7, "yellow", 9), (2, "yellow", 5), (4, "rideshare", 1)],
        "hour int, mode string, count bigint",
    )
    got = [tuple(r) for r in findings.peak_trough_hours(by_hour).collect()]
    assert got == [
        ("rideshare", "peak", 4, 1),
        ("rideshare", "trough", 4, 1),
        ("yellow", "peak", 1, 9),
        ("yellow", "trough", 2, 5),
    ]


def test_dominance_is_null_when_a_mode_is_missing(spark):
    by_hour = spark.createDataFrame(
        [(0, "rideshare", 25), (0, "yellow", 4), (1, "rideshare", 3), (2, "yellow", 2)],
        "hour int, mode string, count bigint",
    )
    got = [tuple(r) for r in findings.hourly_dominance(by_hour).collect()]
    assert got == [(0, 25, 4, 6.3), (1, 3, None, None), (2, None, 2, None)]


def test_recovery_and_share_need_a_baseline(spark):
    shift = spark.createDataFrame(
        [(2019, "yellow", 11, 50.0), (2020, "yellow", 24, 40.0), (2025, "rideshare", 12, 60.0)],
        "year int, mode string, trips bigint, pct double",
    )
    rec = {(r.year, r.mode): (r.trips_per_month, r.recovery_pct) for r in findings.recovery_vs_baseline(shift).collect()}
    assert rec == {(2019, "yellow"): (1.0, 100.0), (2020, "yellow"): (2.0, 200.0), (2025, "rideshare"): (1.0, None)}
    share = {(r.year, r.mode): r.change_vs_baseline_pts for r in findings.share_vs_baseline(shift).collect()}
    assert share == {(2019, "yellow"): 0.0, (2020, "yellow"): -10.0, (2025, "rideshare"): None}
    avg = {(r.year, r.mode): (r.months, r.trips_per_month) for r in findings.monthly_average(shift).collect()}
    assert avg[(2019, "yellow")] == (11, 1.0) and avg[(2020, "yellow")] == (12, 2.0)


def test_borough_shares_keep_the_null_borough(spark):
    by_zone = spark.createDataFrame(
        [(None, "rideshare", 1), ("Queens", "rideshare", 15), ("Queens", "yellow", 1)],
        "Borough string, mode string, count bigint",
    )
    conc = {(r.Borough, r.mode): r.pct for r in findings.borough_concentration(by_zone).collect()}
    assert conc == {(None, "rideshare"): 6.3, ("Queens", "rideshare"): 93.8, ("Queens", "yellow"): 100.0}
    share = {(r.Borough, r.mode): r.pct for r in findings.borough_mode_share(by_zone).collect()}
    assert share == {(None, "rideshare"): 100.0, ("Queens", "rideshare"): 93.8, ("Queens", "yellow"): 6.3}
