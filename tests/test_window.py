"""The study window: its ranges, its months, and the boundary instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripmarts.functions.calendar import StudyWindow


def test_ranges_merge_contiguous_years_and_clip_at_cutoff():
    w = StudyWindow()
    assert w.ranges() == [
        (dt.datetime(2019, 2, 1), dt.datetime(2021, 1, 1)),
        (dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)),
    ]
    assert w.whole_years().ranges()[0][0] == dt.datetime(2019, 1, 1)


def test_months_come_from_the_window():
    w = StudyWindow()
    assert w.months_per_year() == {2019: 11, 2020: 12, 2025: 12}
    assert (w.baseline_year(), w.latest_year()) == (2019, 2025)
    assert StudyWindow((2020,), "2020-03-15 00:00:00").months_per_year() == {2020: 10}


def test_boundaries(spark):
    w = StudyWindow()
    cases = [
        ("2019-01-31 23:59:59", False),
        ("2019-02-01 00:00:00", True),
        ("2020-12-31 23:59:59.999999", True),
        ("2021-01-01 00:00:00", False),
        ("2024-12-31 23:59:59", False),
        ("2025-12-31 23:59:59", True),
        ("2026-01-01 00:00:00", False),
        ("2001-01-01 00:00:00", False),
        ("2058-01-01 00:00:00", False),
        (None, False),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string").select(
        "t", F.col("t").cast("timestamp_ntz").alias("ts")
    )
    got = {r.t: bool(r.inside) for r in df.select("t", F.coalesce(w.contains("ts"), F.lit(False)).alias("inside")).collect()}
    assert got == {t: want for t, want in cases}


def test_cutoff_shortfall(spark):
    w = StudyWindow()
    df = spark.createDataFrame(
        [("2019-01-31 23:59:59",), ("2019-02-01 00:00:00",), ("2018-12-31 00:00:00",)], "t string"
    ).select(F.col("t").cast("timestamp_ntz").alias("ts"))
    got = [r[0] for r in df.select(w.cutoff_shortfall("ts")).collect()]
    assert got == [True, False, False]


def test_jobs_take_another_window(spark, sf001):
    from tripmarts import jobs

    default = {r.year: r["count"] for r in jobs.trips_by_year(spark, sf001).collect()}
    only_2020 = StudyWindow((2020,), None)
    got = [tuple(r) for r in jobs.trips_by_year(spark, sf001, only_2020).collect()]
    assert got == [(2020, default[2020])]
    months = {r.year: r.months for r in jobs.monthly_average(spark, sf001, only_2020).collect()}
    assert months == {2020: 12}


def test_wall_clock_seconds_ignore_daylight_saving(spark):
    from tripmarts.functions.calendar import wall_clock_seconds

    pairs = [
        ("2019-03-10 02:49:23", "2019-03-10 03:07:41", 1098),
        ("2019-03-10 01:50:00", "2019-03-10 03:10:00", 4800),
        ("2019-11-03 01:10:00", "2019-11-03 01:50:00", 2400),
        ("2019-12-31 23:59:59.900000", "2020-01-01 00:00:01.100000", 1),
        ("2020-01-01 00:00:01.100000", "2019-12-31 23:59:59.900000", -1),
        ("2019-02-01 00:00:00", "2058-02-01 00:00:00", 1230768000),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
    )
    got = [r[0] for r in df.select(wall_clock_seconds("a", "b")).collect()]
    assert got == [want for _, _, want in pairs]
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
