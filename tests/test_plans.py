"""Plan shape: pushdown, pruning, partial aggregation, broadcast, one scan for all marts."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tripmarts.plans import marts as M
from tripmarts.plans import pipeline
from tripmarts.sources.sinks import fresh_location, read_back, write_table
from tripmarts.sources.tables import RawTables, zone_dimension


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return RawTables.load(spark, sf001)


@pytest.fixture(scope="module")
def trips(raw):
    return M.trips_with_mode({"yellow": pipeline.silver_yellow(raw), "rideshare": pipeline.silver_rideshare(raw)})


def test_silver_is_narrow_and_pushes_the_window(raw):
    plan = plan_text(pipeline.silver_yellow(raw))
    assert "Exchange" not in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2019-02-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2026-01-01T00:00)" in plan


def test_marts_read_only_the_columns_they_need(trips):
    plan = plan_text(M.trips_by_period(trips))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz>" in plan
    assert "ReadSchema: struct<pickup_datetime:timestamp_ntz>" in plan
    assert "partial_count" in plan


def test_zone_mart_aggregates_before_a_broadcast_join(raw, trips):
    plan = plan_text(M.trips_by_zone(trips, zone_dimension(raw.zones)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    join_at = plan.index("BroadcastHashJoin")
    # The per-zone partial count sits below the join in the tree (later in the listing).
    assert "partial_count" in plan[join_at:]


def test_single_pass_marts_never_rescan_raw_tables(raw, trips):
    stacked = M.marts_single_scan(trips, zone_dimension(raw.zones))
    plan = plan_text(stacked)
    for table in ("yellow_trips_old", "yellow_trips_new", "rideshare_trips"):
        assert table not in plan


def test_partitioned_read_prunes_to_one_year(spark, raw):
    path = fresh_location(spark, "plan-partitioned")
    df = pipeline.silver_yellow(raw).withColumn("pickup_year", F.year("pickup_datetime"))
    write_table(df, path, partition_by=("pickup_year",))
    plan = plan_text(read_back(spark, path).filter(F.col("pickup_year") == 2020))
    assert "PartitionFilters: [isnotnull(pickup_year" in plan
    assert "(pickup_year" in plan and "= 2020)" in plan


def test_silver_and_marts_run_inside_whole_stage_codegen(raw, trips):
    for df in (pipeline.silver_yellow(raw), M.trips_by_hour(trips, ordered=False)):
        df.collect()  # adaptive plans show their code-generation stages once final
        plan = plan_text(df)
        assert "[codegen id :" in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
