"""Declarative specs of the trip feeds and their conformed (silver) schemas.

A feed is described by data, not code: its mode label, the file-name prefix of
its monthly deliveries, and the mapping from raw column to silver column and
type.  One generic ``conform`` (see ``tripmarts.operators.conform``) applies any
spec, so a new feed or a new schema vintage is a new mapping, not a new job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnMap:
    source: str
    target: str
    dtype: str


@dataclass(frozen=True)
class FeedSpec:
    """One trip feed: label, delivery prefix, pickup column and column mapping."""

    mode: str
    silver_table: str
    file_prefix: str
    pickup_column: str
    dropoff_column: str
    fare_column: str
    columns: tuple[ColumnMap, ...]

    @property
    def silver_columns(self) -> list[str]:
        return [c.target for c in self.columns]

    def source_of(self, target: str) -> str:
        for c in self.columns:
            if c.target == target:
                return c.source
        raise KeyError(f"feed {self.mode!r} has no silver column {target!r}")


# Silver yellow: ten columns, in this order (raw name, silver name, silver type).
YELLOW = FeedSpec(
    mode="yellow",
    silver_table="yellow",
    file_prefix="yellow_tripdata",
    pickup_column="tpep_pickup_datetime",
    dropoff_column="tpep_dropoff_datetime",
    fare_column="fare_amount",
    columns=(
        ColumnMap("tpep_pickup_datetime", "pickup_datetime", "timestamp_ntz"),
        ColumnMap("tpep_dropoff_datetime", "dropoff_datetime", "timestamp_ntz"),
        ColumnMap("passenger_count", "passenger_count", "double"),
        ColumnMap("trip_distance", "trip_distance", "double"),
        ColumnMap("PULocationID", "pu_location_id", "int"),
        ColumnMap("DOLocationID", "do_location_id", "int"),
        ColumnMap("payment_type", "payment_type", "int"),
        ColumnMap("fare_amount", "fare_amount", "double"),
        ColumnMap("tip_amount", "tip_amount", "double"),
        ColumnMap("total_amount", "total_amount", "double"),
    ),
)

# Silver rideshare: seven columns named as in yellow, in this order.
RIDESHARE = FeedSpec(
    mode="rideshare",
    silver_table="fhvhv",
    file_prefix="fhvhv_tripdata",
    pickup_column="pickup_datetime",
    dropoff_column="dropoff_datetime",
    fare_column="base_passenger_fare",
    columns=(
        ColumnMap("pickup_datetime", "pickup_datetime", "timestamp_ntz"),
        ColumnMap("dropoff_datetime", "dropoff_datetime", "timestamp_ntz"),
        ColumnMap("PULocationID", "pu_location_id", "int"),
        ColumnMap("DOLocationID", "do_location_id", "int"),
        ColumnMap("trip_miles", "trip_distance", "double"),
        ColumnMap("base_passenger_fare", "fare_amount", "double"),
        ColumnMap("tips", "tip_amount", "double"),
    ),
)

FEEDS = {YELLOW.mode: YELLOW, RIDESHARE.mode: RIDESHARE}

# The raw rideshare delivery schema, declared for streaming reads that must not
# infer it.
RIDESHARE_RAW_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("originating_base_num", T.StringType()),
        T.StructField("request_datetime", T.TimestampNTZType()),
        T.StructField("on_scene_datetime", T.TimestampNTZType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.LongType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("bcf", T.DoubleType()),
        T.StructField("sales_tax", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
        T.StructField("shared_request_flag", T.StringType()),
        T.StructField("shared_match_flag", T.StringType()),
        T.StructField("access_a_ride_flag", T.StringType()),
        T.StructField("wav_request_flag", T.StringType()),
        T.StructField("wav_match_flag", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def raw_schema_subset(schema: T.StructType, names: list[str]) -> T.StructType:
    """The fields of ``schema`` named in ``names``, in schema order."""
    wanted = set(names)
    return T.StructType([f for f in schema.fields if f.name in wanted])
