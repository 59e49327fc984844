"""Further views of the study trips: busiest zones, weekly rhythm, monthly recovery, fares, durations.

Each is a grouped aggregate over the trip fact (partial aggregation, a small
shuffle), with windows applied only to the aggregate.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow, pickup_hour, pickup_year, wall_clock_seconds
from tripmarts.functions.ratios import percent
from tripmarts.operators.relational import count_by, join_dimension, sum_by, with_share
from tripmarts.sources.files import FILE_PERIOD_PATTERN
from tripmarts.sources.sinks import materialize

# Zones listed per mode and year in the busiest-zones report.
TOP_ZONES = 10
# Quantiles of trip duration reported (median and 90th percentile).
DURATION_QUANTILES = (0.5, 0.9)


def busiest_pickup_zones(trips: DataFrame, k: int = TOP_ZONES) -> DataFrame:
    """``year, mode, rank, pu_location_id, count, pct``: the ``k`` busiest pickup zones.

    ``pct`` is the zone's share of all the mode's trips that year (trips with
    a NULL zone count in the total but are not a zone).  Ties rank the lower
    zone id first.  Counting per zone first keeps the window on a few
    thousand rows.
    """
    per_zone = count_by(trips, pickup_year("pickup_datetime").alias("year"), "mode", "pu_location_id")
    group = Window.partitionBy("year", "mode")
    ranked = per_zone.withColumn("pct", percent(F.col("count"), F.sum("count").over(group))).filter(
        F.col("pu_location_id").isNotNull()
    )
    rank = F.row_number().over(group.orderBy(F.col("count").desc(), F.col("pu_location_id").asc()))
    return (
        ranked.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("year", "mode", "rank", "pu_location_id", "count", "pct")
        .orderBy("year", "mode", "rank")
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """``weekday, hour, mode, count``; weekday 1 is Monday and 7 is Sunday, wall-clock."""
    weekday = (F.weekday("pickup_datetime") + 1).alias("weekday")
    return count_by(trips, weekday, pickup_hour("pickup_datetime").alias("hour"), "mode").orderBy(
        "weekday", "hour", "mode"
    )


def monthly_recovery_curve(by_period: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """``year, month, mode, count, baseline_count, pct_of_baseline`` from ``trips_by_period``.

    Each month's trips as a percent of the same calendar month in the
    baseline year; NULL where the baseline month has no trips (January 2019
    lies before the cutoff).
    """
    base = window.baseline_year()
    same_month = Window.partitionBy("mode", "month")
    baseline = F.max(F.when(F.col("year") == base, F.col("count"))).over(same_month)
    return (
        by_period.withColumn("baseline_count", baseline)
        .withColumn("pct_of_baseline", percent(F.col("count"), F.col("baseline_count")))
        .select("year", "month", "mode", "count", "baseline_count", "pct_of_baseline")
        .orderBy("year", "month", "mode")
    )


def fare_per_mile_by_mode(trips: DataFrame) -> DataFrame:
    """``year, mode, priced_trips, miles, fares, fare_per_mile`` over trips with positive fare and distance.

    Total fares over total miles (a ratio of sums, so a few absurd distances
    cannot dominate as they would an average of ratios), rounded to cents.
    The totals are reported to a thousandth of a mile and to the cent.
    """
    priced = trips.filter((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))
    sums = priced.groupBy(pickup_year("pickup_datetime").alias("year"), "mode").agg(
        F.count(F.lit(1)).alias("priced_trips"),
        F.sum(F.col("trip_distance").cast("decimal(20, 6)")).cast("double").alias("miles"),
        F.sum(F.col("fare_amount").cast("decimal(20, 6)")).cast("double").alias("fares"),
    )
    return sums.select(
        "year",
        "mode",
        "priced_trips",
        F.round("miles", 3).alias("miles"),
        F.round("fares", 2).alias("fares"),
        F.round(F.col("fares") / F.col("miles"), 2).alias("fare_per_mile"),
    ).orderBy("year", "mode")


def _rank_at(q: float, total: F.Column) -> F.Column:
    """Nearest rank ``ceil(q * total)`` in integer arithmetic (q as a fraction)."""
    frac = Fraction(str(q))
    return ((total * frac.numerator + (frac.denominator - 1)) / frac.denominator).cast("bigint")


def _quantile_column(q: float) -> str:
    return "median_minutes" if q == 0.5 else f"p{100 * q:g}_minutes".replace(".", "_")


def trip_duration_by_mode(trips: DataFrame, quantiles: tuple[float, ...] = DURATION_QUANTILES) -> DataFrame:
    """``year, mode, timed_trips`` and a column per quantile, over trips whose dropoff follows pickup.

    The columns are named ``median_minutes``, ``p90_minutes``, ``p99_9_minutes`` and so on.  They hold
    exact nearest-rank quantiles: the smallest duration (wall-clock seconds, truncated) whose
    running count reaches ``ceil(q * n)``.  Trips are first counted per (year, mode, second).  Running
    counts are then taken within each hour of duration and added to those of the hours before, so
    no task sorts a whole group's histogram.
    """
    seconds = wall_clock_seconds("pickup_datetime", "dropoff_datetime")
    timed = trips.filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    counts = count_by(timed, pickup_year("pickup_datetime").alias("year"), "mode", seconds.alias("seconds"))
    hist = materialize(counts).withColumn("hour", F.floor(F.col("seconds") / 3600))
    group = Window.partitionBy("year", "mode")
    earlier = group.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = sum_by(hist, "count", "year", "mode", "hour").select(
        "year",
        "mode",
        "hour",
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.sum("count").over(group).alias("total"),
    )
    within = Window.partitionBy("year", "mode", "hour").orderBy("seconds")
    cum = hist.join(hours, ["year", "mode", "hour"]).withColumn("cum", F.col("before") + F.sum("count").over(within))
    picks = [
        F.round(F.min(F.when(F.col("cum") >= _rank_at(q, F.col("total")), F.col("seconds"))) / 60.0, 2).alias(
            _quantile_column(q)
        )
        for q in quantiles
    ]
    return cum.groupBy("year", "mode").agg(F.max("total").cast("bigint").alias("timed_trips"), *picks).orderBy("year", "mode")


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``pickup_borough, dropoff_borough, mode, count``: trips between boroughs.

    Trips are counted per (pickup zone, dropoff zone, mode) first, so both
    zone joins probe at most zones x zones x modes rows; each join broadcasts
    the zone table behind its size check.  A trip whose pickup or dropoff
    zone has no lookup row is left out; a zone listed twice counts twice, as
    in the borough mart.
    """
    pairs = count_by(trips, "pu_location_id", "do_location_id", "mode")
    picked = join_dimension(pairs, zones.withColumnRenamed("Borough", "pickup_borough"), "pu_location_id", "location_id")
    dropped = join_dimension(
        picked, zones.withColumnRenamed("Borough", "dropoff_borough"), "do_location_id", "location_id"
    )
    return sum_by(dropped, "count", "pickup_borough", "dropoff_borough", "mode").orderBy(
        "pickup_borough", "dropoff_borough", "mode"
    )


def yellow_payment_mix(silver_yellow: DataFrame) -> DataFrame:
    """``year, payment_type, count, pct``: each payment type's share of a year's yellow trips."""
    per_type = count_by(silver_yellow, pickup_year("pickup_datetime").alias("year"), "payment_type")
    return with_share(per_type, "count", ["year"], "pct").orderBy("year", "payment_type")


def late_deliveries_by_month(trips_with_files: DataFrame) -> DataFrame:
    """``year, month, mode, trips, late_trips``: study trips per pickup month, and how many came late.

    ``trips_with_files`` is the trip fact with each row's ``source_file``.
    A trip is late when its delivery file's month (from the file name) is
    after its own pickup month.  Rows are first counted per (pickup month,
    mode, file), so the file name is parsed once per group.
    """
    per_file = count_by(
        trips_with_files,
        pickup_year("pickup_datetime").alias("year"),
        F.month("pickup_datetime").alias("month"),
        "mode",
        "source_file",
    )
    fy = F.regexp_extract("source_file", FILE_PERIOD_PATTERN, 1).cast("int")
    fm = F.regexp_extract("source_file", FILE_PERIOD_PATTERN, 2).cast("int")
    late = (fy * 12 + fm) > (F.col("year") * 12 + F.col("month"))
    return (
        per_file.groupBy("year", "month", "mode")
        .agg(
            F.sum("count").cast("bigint").alias("trips"),
            F.sum(F.when(late, F.col("count")).otherwise(0)).cast("bigint").alias("late_trips"),
        )
        .orderBy("year", "month", "mode")
    )
