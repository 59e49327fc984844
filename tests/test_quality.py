"""Quality reports on hand-made rows: each check counted on its own."""

from __future__ import annotations

import datetime as dt

from tripmarts.plans import quality
from tripmarts.sources.feeds import RIDESHARE, YELLOW
from tripmarts.sources.tables import zone_dimension

YELLOW_SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double, "
    "PULocationID bigint, source_file string"
)
RIDE_SCHEMA = (
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, base_passenger_fare double, "
    "PULocationID bigint, source_file string"
)


def _t(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def test_raw_checks_are_counted_independently(spark):
    yellow = spark.createDataFrame(
        [
            (None, _t("2019-03-01 10:00:00"), 5.0, 1, "yellow_tripdata_2019-03.parquet"),
            (_t("2019-01-15 10:00:00"), _t("2019-01-15 09:00:00"), -2.0, 1, "yellow_tripdata_2019-01.parquet"),
            (_t("2021-06-01 10:00:00"), None, 5.0, None, "yellow_tripdata_2021-06.parquet"),
            (_t("2020-06-01 10:00:00"), _t("2020-06-01 10:30:00"), 5.0, 999, "yellow_tripdata_2020-06.parquet"),
            (_t("2020-06-01 10:00:00"), _t("2020-06-01 10:30:00"), 5.0, 999, "yellow_tripdata_2020-06.parquet"),
        ],
        YELLOW_SCHEMA,
    )
    rides = spark.createDataFrame(
        [(_t("2025-02-01 10:00:00"), _t("2025-02-01 10:20:00"), 9.0, 2, "fhvhv_tripdata_2025-02.parquet")],
        RIDE_SCHEMA,
    )
    zones = zone_dimension(
        spark.createDataFrame([("1", "Queens"), ("2", "Bronx"), ("2", "Bronx ")], "LocationID string, Borough string")
    )
    got = {
        (r.feed, r.check): r.rows
        for r in quality.raw_quality_report(
            {"yellow": (YELLOW, [yellow]), "rideshare": (RIDESHARE, [rides])}, zones
        ).collect()
    }
    assert len(got) == 14
    assert got[("yellow", "null_pickup")] == 1
    assert got[("yellow", "outside_study_years")] == 1  # 2021 only; the NULL pickup has no year
    assert got[("yellow", "before_cutoff")] == 1
    assert got[("yellow", "dropoff_before_pickup")] == 1
    assert got[("yellow", "negative_fare")] == 1
    assert got[("yellow", "unmatched_pickup_zone")] == 3  # NULL id and two rows of id 999
    assert got[("yellow", "repeated_row")] == 1
    assert all(v == 0 for (feed, _), v in got.items() if feed == "rideshare")


def test_zone_lookup_rows_get_one_row_per_issue(spark):
    zones = spark.createDataFrame(
        [
            ("1", "Queens", "Astoria", "Boro Zone"),
            ("2", "", " Padded", "Boro Zone"),
            ("3", "Bronx", "Mott Haven", "Boro Zone"),
            ("3", "Bronx ", "Mott Haven", "Boro Zone"),
            ("4", None, "Nowhere", None),
        ],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    got = sorted((r.LocationID, r.Borough, r.issue) for r in quality.zone_lookup_check(zones).collect())
    assert got == [
        ("2", "", "missing_borough"),
        ("2", "", "untrimmed_text"),
        ("3", "Bronx", "repeated_id"),
        ("3", "Bronx ", "repeated_id"),
        ("3", "Bronx ", "untrimmed_text"),
        ("4", None, "missing_borough"),
    ]


def test_misfiled_rows_compare_pickup_month_with_the_file_name(spark):
    rows = spark.createDataFrame(
        [
            (_t("2019-02-28 23:50:00"), "yellow_tripdata_2019-03.parquet"),
            (_t("2019-03-02 08:00:00"), "yellow_tripdata_2019-03.parquet"),
            (None, "yellow_tripdata_2019-03.parquet"),
        ],
        "tpep_pickup_datetime timestamp_ntz, source_file string",
    )
    got = [tuple(r) for r in quality.misfiled_trips({"yellow": [(rows, "tpep_pickup_datetime")]}).collect()]
    assert got == [("yellow_tripdata_2019-03.parquet", "yellow", 3, 1)]
