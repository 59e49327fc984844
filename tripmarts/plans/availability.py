"""Where and when each mode could be had: other offers near a trip, and times without a pickup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow, ntz_literal, pickup_year, wall_clock_micros
from tripmarts.operators.nearest import nearest_in_time
from tripmarts.operators.relational import BROADCAST_ROW_LIMIT, row_limit_holds
from tripmarts.plans.comparisons import NO_PLACES

# An offer this many minutes away from the pickup, or nearer, was an alternative.
WAIT_MINUTES = 10
MODES = ("yellow", "rideshare")


def route() -> Column:
    """Pickup and dropoff zone; NULL if either is missing or no place."""
    ends = [F.col("pu_location_id"), F.col("do_location_id")]
    placed = [c.isNotNull() & ~c.isin(*NO_PLACES) for c in ends]
    return F.when(placed[0] & placed[1], F.struct(*ends))


def nearest_offer(yellow: DataFrame, rideshare: DataFrame, wait_minutes: int = WAIT_MINUTES) -> DataFrame:
    """Each yellow trip with the rideshare trip on its route that was picked up closest in time.

    Returns ``pickup_datetime, pu_location_id, do_location_id, yellow_fare, offer_pickup,
    offer_fare, alternative``.  Rideshare trips without a fare are no offers, and of equally near
    ones the earlier, then the cheaper one counts.  ``alternative`` says whether the offer was at
    most ``wait_minutes`` away.
    """
    offers = rideshare.where("fare_amount is not null").select(route().alias("route"), "pickup_datetime", "fare_amount")
    trips = yellow.select("pickup_datetime", "pu_location_id", "do_location_id", "fare_amount", route().alias("route"))
    found = nearest_in_time(trips, offers, "route", "pickup_datetime", ("fare_amount",), "offer")
    apart = F.abs(wall_clock_micros("pickup_datetime", "offer.at"))
    return found.select(
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        F.col("fare_amount").alias("yellow_fare"),
        F.col("offer.at").alias("offer_pickup"),
        F.col("offer.fare_amount").alias("offer_fare"),
        F.coalesce(apart <= wait_minutes * 60_000_000, F.lit(False)).alias("alternative"),
    )


def idle_stretches(trips: DataFrame, zones: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """``year, mode, location_id, idle_from, idle_until, idle_hours``: each zone's longest time without a pickup.

    Every listed zone has a row per year and mode; without pickups it spans the year's part of the
    window.  Of equally long stretches the earliest counts.

    Gaps are looked for within each day of a zone, so a busy zone is spread over many tasks, and
    then between its days.  The window's ends take part as if they were days with one pickup.
    """
    places = zones.select("location_id").where(F.col("location_id").isNotNull() & ~F.col("location_id").isin(*NO_PLACES)).distinct()
    side = F.broadcast(places) if row_limit_holds(places, BROADCAST_ROW_LIMIT) else places
    keys = ("year", "mode", "location_id")

    def stretch(start: Column | str, end: Column | str) -> Column:
        # The smallest is the longest, then the earliest.
        start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
        length = wall_clock_micros(start, end)
        return F.when(start.isNotNull(), F.struct((-length).alias("minus"), start.alias("idle_from"), end.alias("idle_until")))

    pickups = trips.select(
        pickup_year("pickup_datetime").alias("year"), "mode", F.col("pu_location_id").alias("location_id"), "pickup_datetime"
    ).join(side, "location_id", "left_semi").distinct()
    day = F.to_date("pickup_datetime").alias("day")
    previous = F.lag("pickup_datetime").over(Window.partitionBy(*keys, "day").orderBy("pickup_datetime"))
    days = (
        pickups.select(*keys, day, "pickup_datetime")
        .select("*", previous.alias("previous"))
        .groupBy(*keys, "day")
        .agg(
            F.min("pickup_datetime").alias("first"),
            F.max("pickup_datetime").alias("last"),
            F.min(stretch("previous", "pickup_datetime")).alias("within"),
        )
        .drop("day")
    )
    ends = [
        F.struct(F.lit(y).alias("year"), F.lit(mode).alias("mode"), ntz_literal(str(moment)).alias("first"))
        for y, bounds in window.year_bounds().items() for mode in MODES for moment in bounds
    ]
    limits = places.select("location_id", F.explode(F.array(*ends)).alias("end")).select("location_id", "end.*", F.col("end.first").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("first", "last"))
    longest = (
        days.unionByName(limits, allowMissingColumns=True)
        .select("*", before.alias("before"))
        .groupBy(*keys)
        .agg(F.min(F.least(stretch("before", "first"), "within")).alias("idle"))
    )
    return longest.select(
        *keys, "idle.idle_from", "idle.idle_until", (-F.col("idle.minus") / 3_600_000_000).alias("idle_hours")
    ).orderBy(*keys)
