"""What differs between the modes and the study years: tips, airports, prices, fleets, trip patterns.

Each view counts or sums trips per small group inside the read tasks first, so hot zones and
years are merged before the shuffle, and compares the groups afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow, pickup_hour, pickup_year
from tripmarts.functions.casts import strict_cast
from tripmarts.functions.ratios import percent
from tripmarts.operators.relational import BROADCAST_ROW_LIMIT, count_by, row_limit_holds, sum_by

AIRPORT = "Airport"
# Zone ids that stand for "unknown" and "outside the city", not for a place.
NO_PLACES = (264, 265)


def _year() -> Column:
    return pickup_year("pickup_datetime").alias("year")


def _exact(amount: str | Column) -> Column:
    """Sum of dollar amounts, independent of the order in which tasks add them."""
    return F.sum((F.col(amount) if isinstance(amount, str) else amount).cast("decimal(20, 6)"))


def tip_rate_by_mode(trips: DataFrame) -> DataFrame:
    """``year, mode, trips, fares, tips, tip_pct`` over trips with a fare and a tip amount.

    Tips are compared as sums, so refunds and zero fares count as they stand.  ``tip_pct`` is NULL
    where fares add up to 0.
    """
    known = trips.where(F.col("fare_amount").isNotNull() & F.col("tip_amount").isNotNull())
    sums = known.groupBy(_year(), "mode").agg(
        F.count(F.lit(1)).alias("trips"),
        _exact("fare_amount").cast("double").alias("fares"),
        _exact("tip_amount").cast("double").alias("tips"),
    )
    return sums.withColumn("tip_pct", F.try_divide(100 * F.col("tips"), F.col("fares"))).orderBy("year", "mode")


def airport_pickup_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``year, mode, airport_trips, pct``: each mode's part of a year's pickups in airport zones.

    ``zones`` is the zone lookup with ``LocationID`` and ``service_zone``.  A zone that it lists twice counts once.
    """
    airports = (
        zones.where(F.col("service_zone") == AIRPORT)
        .select(strict_cast(F.col("LocationID"), "int", "LocationID").alias("pu_location_id"))
        .distinct()
    )
    per_zone = count_by(trips, _year(), "mode", "pu_location_id", name="airport_trips")
    side = F.broadcast(airports) if row_limit_holds(airports, BROADCAST_ROW_LIMIT) else airports
    counts = sum_by(per_zone.join(side, "pu_location_id", "left_semi"), "airport_trips", "year", "mode")
    both = F.sum("airport_trips").over(Window.partitionBy("year"))
    return counts.withColumn("pct", percent(F.col("airport_trips"), both)).orderBy("year", "mode")


def same_route_fare_gap(trips: DataFrame) -> DataFrame:
    """Yellow fares against the rideshare price of the same routes, per year.

    A route is a pickup and a dropoff zone, and counts in years in which both modes served it.
    ``rideshare_cost`` prices every yellow trip at its route's mean rideshare fare, and
    ``price_ratio`` divides that by ``yellow_fares`` (NULL where those add up to 0).
    """
    ends = ("pu_location_id", "do_location_id")
    placed = trips.where(
        reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.col(c).isin(*NO_PLACES) for c in ends])
        & F.col("fare_amount").isNotNull()
    )
    yellow, rideshare = F.col("mode") == "yellow", F.col("mode") == "rideshare"
    routes = placed.groupBy(_year(), *ends).agg(
        F.count_if(yellow).alias("yellow_trips"),
        F.count_if(rideshare).alias("rideshare_trips"),
        _exact(F.when(yellow, F.col("fare_amount"))).alias("yellow_fares"),
        _exact(F.when(rideshare, F.col("fare_amount"))).cast("double").alias("rideshare_fares"),
    )
    cost = F.col("yellow_trips") * F.col("rideshare_fares") / F.col("rideshare_trips")
    sums = routes.where("yellow_trips > 0 and rideshare_trips > 0").groupBy("year").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("yellow_trips").alias("yellow_trips"),
        F.sum("yellow_fares").cast("double").alias("yellow_fares"),
        F.sum(cost).alias("rideshare_cost"),
    )
    return sums.withColumn("price_ratio", F.try_divide("rideshare_cost", "yellow_fares")).orderBy("year")


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """``year, mode, peak_trips, peak_time``: the most trips under way at once, and when first.

    A trip runs from its pickup up to, but not including, its dropoff, and belongs to its pickup's
    year.  Trips without a later dropoff are left out.  Pickups and dropoffs are netted per moment, then per
    hour.  Running totals over the hours give each hour's start, so moments are only added up within their hour.
    """
    timed = trips.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    ends = F.array(
        F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("step")),
        F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("step")),
    )
    steps = timed.select(_year(), "mode", F.explode(ends).alias("end")).select("year", "mode", "end.*")
    hour = (F.to_date("moment").alias("day"), F.hour("moment").alias("hour"))
    moments = sum_by(steps, "step", "year", "mode", "moment").select("*", *hour)
    in_order = Window.partitionBy("year", "mode").orderBy("day", "hour")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    hours = sum_by(moments, "step", "year", "mode", "day", "hour").select(
        "year", "mode", "day", "hour", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("year", "mode", "day", "hour").orderBy("moment")
    running = moments.withColumn("within", F.sum("step").over(within)).join(hours, ["year", "mode", "day", "hour"])
    under_way = running.select("year", "mode", "moment", (F.col("before") + F.col("within")).alias("n"))
    # The first of equal peaks: most trips, then the earliest moment.
    first = under_way.groupBy("year", "mode", "n").agg(F.min("moment").alias("moment"))
    peak = first.groupBy("year", "mode").agg(F.max("n").alias("peak_trips"), F.max_by("moment", "n").alias("peak_time"))
    return peak.orderBy("year", "mode")


def shape_change(trips: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """``mode, dimension, year, moved_pct``: how differently trips are spread than in the baseline year.

    The dimensions are the pickup's ``hour``, ``weekday`` and ``pickup_zone``.  ``moved_pct`` is the part of a
    year's trips that would have to take another value for the year to be spread like the baseline:
    0 for equal shares, 100 for no common value.  Missing and unlisted zones are values of their own.
    Trips are counted once for all dimensions.
    """
    base = window.baseline_year()
    later = [y for y in sorted(window.months_per_year()) if y != base]
    counts = count_by(
        trips, "mode", _year(), pickup_hour("pickup_datetime").alias("hour"),
        F.weekday("pickup_datetime").alias("weekday"), F.col("pu_location_id").alias("pickup_zone"),
    )
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("hour", "weekday", "pickup_zone")])
    spread = counts.select("mode", "year", "count", F.explode(values).alias("v"))

    def in_year(year: Column | int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col("count"))), F.lit(0))

    years = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"in_{y}").alias("now")) for y in later]).cast(
        "array<struct<year: int, now: bigint>>"
    )
    pairs = (
        spread.groupBy("mode", "v.dimension", "v.value")
        .agg(in_year(base).alias("then"), *[in_year(y).alias(f"in_{y}") for y in later])
        .select("mode", "dimension", "then", F.explode(years).alias("y"))
        .select("mode", "dimension", "then", "y.*")
    )
    whole = Window.partitionBy("mode", "dimension", "year")
    shares = pairs.withColumn("all_then", F.sum("then").over(whole)).withColumn("all_now", F.sum("now").over(whole))
    moved = F.abs(F.col("now") / F.col("all_now") - F.col("then") / F.col("all_then"))
    return (
        shares.where("all_then > 0 and all_now > 0")
        .groupBy("mode", "dimension", "year")
        .agg((50 * F.sum(moved)).alias("moved_pct"))
        .orderBy("mode", "dimension", "year")
    )
