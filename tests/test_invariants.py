"""Invariants between marts, silver and layouts, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmarts.plans import marts as M
from tripmarts.plans import pipeline, quality
from tripmarts.sources.sinks import fresh_location, read_back, write_table
from tripmarts.sources.tables import RawTables, zone_dimension


def _total(df, col="count"):
    return df.agg(F.sum(col)).collect()[0][0] or 0


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_marts_add_up(spark, request, dataset):
    raw = RawTables.load(spark, request.getfixturevalue(dataset))
    yellow, rideshare = pipeline.silver_yellow(raw), pipeline.silver_rideshare(raw)
    trips = M.trips_with_mode({"yellow": yellow, "rideshare": rideshare})
    zones = zone_dimension(raw.zones)
    study = yellow.count() + rideshare.count()

    assert _total(M.trips_by_period(trips)) == study
    assert _total(M.trips_by_hour(trips)) == study
    shift = M.mode_shift_yoy(trips)
    assert _total(shift, "trips") == study

    by_year = {r.year: r["count"] for r in M.trips_by_year(yellow).collect()}
    assert by_year == {r.year: r.trips for r in shift.filter("mode = 'yellow'").collect()}

    # Borough matches: each trip counts once per lookup row of its zone, and the
    # trips the lookup cannot place are exactly the unmatched ones.
    listings = {r.location_id: r.n for r in zones.groupBy("location_id").agg(F.count("*").alias("n")).collect()}
    per_zone = {
        r.pu_location_id: r.n for r in trips.groupBy("pu_location_id").agg(F.count("*").alias("n")).collect()
    }
    matched_pairs = sum(n * listings.get(z, 0) for z, n in per_zone.items() if z is not None)
    assert _total(M.trips_by_zone(trips, zones)) == matched_pairs
    unmatched = _total(quality.unmatched_locations(trips, zones))
    placed = sum(n for z, n in per_zone.items() if z is not None and z in listings)
    assert placed + unmatched == study


def test_layouts_never_change_rows(spark, sf001):
    raw = RawTables.load(spark, sf001)
    rideshare = pipeline.silver_rideshare(raw)
    want = sorted(map(tuple, rideshare.collect()), key=repr)

    rebalanced = fresh_location(spark, "inv-rebalanced")
    write_table(rideshare, rebalanced, files=5)
    got = read_back(spark, rebalanced, rideshare.schema)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    sizes = [r.n for r in got.groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1

    by_year = fresh_location(spark, "inv-by-year")
    write_table(rideshare.withColumn("pickup_year", F.year("pickup_datetime")), by_year, partition_by=("pickup_year",))
    back = read_back(spark, by_year).drop("pickup_year").select(*rideshare.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == want


def test_rebuilding_into_the_same_place_gives_the_same_tables(spark, sf001):
    raw = RawTables.load(spark, sf001)
    root = fresh_location(spark, "rebuild")
    first = pipeline.full_build(spark, raw, root)
    marts_before = {t: sorted(map(tuple, read_back(spark, first.path(t)).collect()), key=repr) for t in pipeline.BUILD_ORDER[2:]}
    second = pipeline.full_build(spark, raw, root)
    assert second.row_counts == first.row_counts
    for t, rows in marts_before.items():
        assert sorted(map(tuple, read_back(spark, second.path(t)).collect()), key=repr) == rows
    assert read_back(spark, second.path("yellow")).count() == first.row_counts["yellow"]


def test_build_stops_at_the_failing_stage_and_reruns_cleanly(spark, sf001):
    import os

    import pytest

    good = RawTables.load(spark, sf001)
    # Made up for the test: a zone lookup whose id is not an integer.
    bad_zones = spark.createDataFrame([("12a", "Queens")], "LocationID string, Borough string")
    bad = RawTables(good.yellow_vintages, good.rideshare_vintages, bad_zones)
    root = fresh_location(spark, "failing-build")
    with pytest.raises(Exception):
        pipeline.full_build(spark, bad, root)
    written = {t for t in pipeline.BUILD_ORDER if os.path.exists(os.path.join(pipeline.table_location(root, t), "_SUCCESS"))}
    assert written == {"yellow", "fhvhv", "trips_by_year", "trips_by_period", "trips_by_hour"}
    rerun = pipeline.full_build(spark, good, root)
    clean = pipeline.full_build(spark, good, fresh_location(spark, "clean-build"))
    assert rerun.row_counts == clean.row_counts
