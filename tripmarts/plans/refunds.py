"""Pair refunds with the trips that they cancel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What a refund has in common with its trip, besides the amount.
SAME = ("pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "trip_distance")
# Rows that one task restores from a count at once.
_TOGETHER = 100_000


def repeat_rows(df: DataFrame, times: str, number: str) -> DataFrame:
    """Each row ``times`` times, with the column ``number`` counting from 1."""
    pieces = df.withColumn("_start", F.explode(F.sequence(F.lit(1).cast("bigint"), times, F.lit(_TOGETHER).cast("bigint"))))
    last = F.least(F.col("_start") + _TOGETHER - 1, F.col(times))
    return pieces.withColumn(number, F.explode(F.sequence("_start", last))).drop("_start")


def match_refunds(trips: DataFrame) -> DataFrame:
    """Every refund (a fare below 0) with ``matched``: whether it cancels a trip of its own.

    A refund cancels a trip with the opposite fare, to the cent, and equal times, zones and
    distance, NULLs being equal.  No trip is cancelled twice and no refund cancels two, and as many
    are paired as can be: of three equal refunds with two trips, two are matched.

    Equal rows are counted before the shuffle and matched by their numbers, so often repeated ones
    don't burden a single task.
    """
    priced = trips.where("fare_amount is not null")
    cents: Column = F.abs(F.round(F.col("fare_amount") * 100).cast("bigint")).alias("cents")
    equal = priced.groupBy(*SAME, cents, "fare_amount").agg(F.count(F.lit(1)).alias("rows"))
    alike = Window.partitionBy(*SAME, "cents")
    refund = F.col("fare_amount") < 0
    originals = F.coalesce(F.sum(F.when(~refund, F.col("rows"))).over(alike), F.lit(0))
    # Fares that differ by less than a cent share the same trips, the lowest first.
    earlier = F.sum("rows").over(alike.orderBy("fare_amount")) - F.col("rows")
    counted = equal.select("*", (originals - earlier).alias("left")).where(refund)
    return repeat_rows(counted, "rows", "number").select(
        "pickup_datetime", "pu_location_id", "do_location_id", "fare_amount", (F.col("number") <= F.col("left")).alias("matched")
    )
