"""Builds with chosen options, and monthly refreshes of stored tables, against full builds."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tripmarts import jobs
from tripmarts.functions.calendar import DEFAULT_WINDOW
from tripmarts.plans.pipeline import BUILD_ORDER, full_build, table_location
from tripmarts.sources.sinks import read_back
from tripmarts.sources.tables import RawTables


def _without(raw: RawTables, month: str) -> RawTables:
    kept = ~F.col("source_file").contains(month)
    return RawTables(tuple(d.where(kept) for d in raw.yellow_vintages), tuple(d.where(kept) for d in raw.rideshare_vintages), raw.zones)


def test_refresh_ends_in_the_tables_of_a_full_build(spark, sf001, tmp_path):
    raw = RawTables.load(spark, sf001)
    store, whole = str(tmp_path / "kept"), str(tmp_path / "whole")
    before = {r[:3]: r[3] for r in spark_rows(jobs.store_deliveries(spark, _without(raw, "2025-12"), store=store))}
    changed = spark_rows(jobs.refresh_delivery(spark, sf001, "2025-12", store=store))
    full_build(spark, raw, whole)
    after = {r[:3]: r[3] for r in spark_rows(read_back(spark, table_location(whole, "trips_by_period")))}
    assert changed and changed == sorted((*k, before.get(k, 0), n) for k, n in after.items() if before.get(k, 0) != n)
    assert spark_rows(jobs.refresh_delivery(spark, sf001, "2025-12", store=store)) == []
    # As if the last refresh had been cut off while replacing the monthly mart.
    shutil.rmtree(table_location(store, "trips_by_period"))
    assert spark_rows(jobs.refresh_delivery(spark, sf001, "2025-12", store=store)) == []
    for table in BUILD_ORDER:
        want = read_back(spark, table_location(whole, table))
        assert_same_rows(read_back(spark, table_location(store, table)).select(*want.columns), spark_rows(want))


def test_a_file_delivered_again_without_study_rows_loses_its_trips(spark, sf001, tmp_path):
    raw, store = RawTables.load(spark, sf001), str(tmp_path / "kept")
    jobs.store_deliveries(spark, raw, store=store)
    # Made-up correction: all pickups of the month's files turn out to be unknown.
    unknown = F.lit(None).cast("timestamp_ntz")
    again = RawTables(
        tuple(d.withColumn("tpep_pickup_datetime", unknown) for d in raw.yellow_vintages),
        tuple(d.withColumn("pickup_datetime", unknown) for d in raw.rideshare_vintages),
        raw.zones,
    )
    changed = jobs.refresh_delivery(spark, again, "2025-12", store=store).collect()
    assert changed and all(r.count_after < r.count_before for r in changed)


def test_options_change_the_study_but_not_the_rows(spark, sf001, tmp_path):
    store = str(tmp_path / "chosen")
    whole = jobs.build_with_options(spark, sf001, DEFAULT_WINDOW, store, split_mb=1)
    assert_same_rows(whole.select("table", "row_count"), spark_rows(jobs.full_build_audit(spark, sf001)))
    rows = {r["table"]: r for r in jobs.build_with_options(spark, sf001, store=store).collect()}
    assert rows["trips_by_year"]["row_count"] == 2
    both = rows["yellow"]["trips"] + rows["fhvhv"]["trips"]
    assert rows["trips_by_period"]["trips"] == rows["trips_by_hour"]["trips"] == rows["mode_shift_yoy"]["trips"] == both
