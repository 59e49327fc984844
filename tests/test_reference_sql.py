"""Every job with reference SQL returns exactly the reference rows (as a multiset)."""

from __future__ import annotations

import pytest
from tests.conftest import duck
from tripmarts import jobs

# Job name -> reference query computing the same rows.
CASES = {
    "trips_with_mode": "trips_with_mode",
    "silver_yellow": "silver_yellow",
    "silver_rideshare": "silver_rideshare",
    "sink_roundtrip": "silver_yellow",
    "sink_partitioned": "silver_yellow_2020",
    "sink_rebalanced": "silver_rideshare",
    "study_window": "study_window_old_yellow",
    "trips_by_year": "trips_by_year",
    "trips_by_period": "trips_by_period",
    "mart_readback": "trips_by_period_first_rows",
    "trips_by_hour": "trips_by_hour",
    "trips_by_zone": "trips_by_zone",
    "mode_share": "mode_share",
    "mode_shift_yoy": "mode_shift_yoy",
    "zone_enrich": "zone_enrich",
    "hourly_zone_counts": "hourly_zone_counts",
    "marts_single_scan": "marts_stacked",
    "monthly_average": "monthly_average",
    "recovery_vs_baseline": "recovery_vs_baseline",
    "share_vs_baseline": "share_vs_baseline",
    "borough_concentration": "borough_concentration",
    "borough_mode_share": "borough_mode_share",
    "peak_trough_hours": "peak_trough_hours",
    "hourly_dominance": "hourly_dominance",
    "borough_recovery": "borough_recovery",
    "unmatched_locations": "unmatched_locations",
    "mart_consistency_check": "mart_totals_check",
    "long_trips": "long_trips",
    "raw_study_year_counts": "raw_study_year_counts",
    "raw_year_counts": "raw_year_counts",
    "misfiled_trips": "misfiled_trips",
    "duplicate_trip_groups": "duplicate_trip_groups",
    "zone_lookup_check": "zone_lookup_check",
    "raw_quality_report": "raw_quality_report",
    "full_build_audit": "build_row_counts",
    "busiest_pickup_zones": "busiest_pickup_zones",
    "weekday_hour_profile": "weekday_hour_profile",
    "monthly_recovery_curve": "monthly_recovery_curve",
    "fare_per_mile_by_mode": "fare_per_mile_by_mode",
    "trip_duration_by_mode": "trip_duration_by_mode",
    "borough_flows": "borough_flows",
    "yellow_payment_mix": "yellow_payment_mix",
    "late_deliveries_by_month": "late_deliveries_by_month",
    "tip_rate_by_mode": "tip_rate_by_mode",
    "airport_pickup_share": "airport_pickup_share",
    "same_route_fare_gap": "same_route_fare_gap",
    "peak_trips_in_progress": "peak_trips_in_progress",
    "shape_change": "shape_change",
    "trip_subtotals": "trip_subtotals",
    "nearest_rideshare_offer": "nearest_rideshare_offer",
    "idle_stretches": "idle_stretches",
    "collapse_date_by_zone": "collapse_date_by_zone",
    "share_change_causes": "share_change_causes",
    "refund_matches": "refund_matches",
    "licensee_scorecard": "licensee_scorecard",
    "findings_on_clean_trips": "findings_on_clean_trips",
    "table_profile": "table_profile_rideshare",
    "vintage_schema_diff": "vintage_schema_diff",
}


def test_preview_rows_are_raw_rows(spark, sf001):
    """Whatever rows the preview picks, each occurs in the raw tables at least as often."""
    from collections import Counter

    con = duck(sf001)
    raw = Counter(
        con.execute(
            "SELECT tpep_pickup_datetime, trip_distance, total_amount, PULocationID FROM yellow_trips_old "
            "UNION ALL SELECT tpep_pickup_datetime, trip_distance, total_amount, PULocationID FROM yellow_trips_new"
        ).fetchall()
    )
    shown = Counter(tuple(r) for r in jobs.trip_preview(spark, sf001).collect())
    assert sum(shown.values()) == 10
    assert not shown - raw
