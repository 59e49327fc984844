"""When and why trips moved between the study years, from counts per day and zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow, pickup_year
from tripmarts.operators.relational import count_by

COLLAPSE_YEAR = 2020
# Bootstrap repetitions, and how many of them one task works through.
REPETITIONS = 10_000
_TOGETHER = 250
SEED = 42


def collapse_dates(trips: DataFrame, year: int = COLLAPSE_YEAR) -> DataFrame:
    """``pu_location_id, mode, collapse_date, before_per_day, after_per_day``: when trips broke down.

    Trips so far are compared with an even spread of the year's trips.  The surplus is largest on
    the day from which there were fewer trips than usual; the earliest such day counts.  Zones
    whose trips never ran ahead have no row.

    The surplus only falls over days without trips, so it can peak only right after a day with
    some, and other days need no rows.  It is compared in whole numbers.
    """
    days = (dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days
    keys = ("pu_location_id", "mode")
    of_year = trips.where(StudyWindow((year,), None).contains("pickup_datetime") & F.col("pu_location_id").isNotNull())
    # A day's number is how many days have passed at its end.
    daily = count_by(of_year, *keys, F.dayofyear("pickup_datetime").alias("passed"))
    zone = Window.partitionBy(*keys)
    sums = daily.select(*keys, "passed", F.sum("count").over(zone.orderBy("passed")).alias("so_far"), F.sum("count").over(zone).alias("total"))
    surplus = days * F.col("so_far") - F.col("total") * F.col("passed")
    peak = sums.where(surplus > 0).groupBy(*keys).agg(
        F.max(F.struct(surplus.alias("surplus"), (-F.col("passed")).alias("minus_passed"), "so_far", "total")).alias("peak")
    )
    passed, so_far = -F.col("peak.minus_passed"), F.col("peak.so_far")
    return peak.select(
        *keys,
        F.date_add(F.lit(dt.date(year, 1, 1)), passed).alias("collapse_date"),
        (so_far / passed).alias("before_per_day"),
        ((F.col("peak.total") - so_far) / (days - passed)).alias("after_per_day"),
    ).orderBy(*keys)


def recovery_intervals(
    trips: DataFrame, window: StudyWindow = DEFAULT_WINDOW, repetitions: int = REPETITIONS, seed: int = SEED
) -> DataFrame:
    """``year, mode, recovery_pct, low_pct, high_pct``: 95 % bounds of each recovery figure.

    A year's monthly trips are compared with those of the baseline year.  In each repetition every
    year draws as many of its own days as it has, with replacement, and the bounds are quantiles of
    the outcomes.  Draws depend only on the seed, so the same trips give the same bounds.

    Trips are read once, into one count per day.  Repetitions then work on those few hundred numbers.
    """
    months, bounds, base = window.months_per_year(), window.year_bounds(), window.baseline_year()
    later = [y for y in bounds if y != base]
    daily = count_by(trips, "mode", pickup_year("pickup_datetime").alias("year"), F.dayofyear("pickup_datetime").alias("day"))
    length = F.create_map(*[F.lit(x) for y, (lo, hi) in bounds.items() for x in (y, (hi - lo).days)])
    # Days without trips need no place in the list: what lies beyond its end counts as 0.
    years = daily.groupBy("mode", "year").agg(
        F.sum("count").alias("trips"), F.transform(F.sort_array(F.collect_list(F.struct("day", "count"))), lambda d: d["count"]).alias("counts")
    ).withColumn("days", length[F.col("year")])

    def drawn(k: Column) -> Column:
        day = F.pmod(F.xxhash64(F.lit(seed), "year", "repetition", k), F.col("days")).cast("int")
        return F.coalesce(F.get("counts", day), F.lit(0).cast("bigint"))

    start = F.sequence(F.lit(0), F.lit(repetitions - 1), F.lit(_TOGETHER))
    dealt = years.select("*", F.explode(start).alias("start")).repartition("start")
    outcomes = dealt.select(
        "*", F.explode(F.sequence("start", F.least(F.col("start") + _TOGETHER, F.lit(repetitions)) - 1)).alias("repetition")
    ).select(
        "mode", "year", "trips", "repetition",
        F.aggregate(F.sequence(F.lit(1), "days"), F.lit(0).cast("bigint"), lambda total, k: total + drawn(k)).alias("total"),
    )
    of = lambda year, value: F.max(F.when(F.col("year") == year, F.col(value)))
    pairs = outcomes.groupBy("mode", "repetition").agg(
        of(base, "total").alias("base_total"),
        of(base, "trips").alias("base_trips"),
        F.array(*[F.struct(F.lit(y).alias("year"), F.lit(months[y]).alias("months"), of(y, "total").alias("total"), of(y, "trips").alias("trips")) for y in later]).alias("years"),
    ).select("mode", "base_total", "base_trips", F.explode("years").alias("now")).where("base_trips is not null and now.trips is not null")
    figure = lambda now, then: F.try_divide(100 * F.col(now) * months[base], F.col(then) * F.col("now.months"))
    spread = pairs.groupBy("now.year", "mode").agg(
        F.first(figure("now.trips", "base_trips")).alias("recovery_pct"),
        F.percentile(figure("now.total", "base_total"), F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"),
    )
    return spread.select(
        "year", "mode", "recovery_pct", F.get("bounds", F.lit(0)).alias("low_pct"), F.get("bounds", F.lit(1)).alias("high_pct")
    ).orderBy("year", "mode")


def share_change_causes(trips: DataFrame, window: StudyWindow = DEFAULT_WINDOW, mode: str = "rideshare") -> DataFrame:
    """``year, change_pts, growth_pts, switching_pts``: why the share of ``mode`` moved since the baseline year.

    Growth is what comes from zones having more or fewer of all trips, switching what comes from
    riders changing modes within their zone.  Each is weighted with the mean of both years, so that
    they add up to the whole change.  A zone served in only one of the years changes weight, not share.
    Missing and unlisted zones take part as zones.
    """
    base = window.baseline_year()
    later = [y for y in sorted(window.months_per_year()) if y != base]
    counts = count_by(trips, pickup_year("pickup_datetime").alias("year"), "pu_location_id", "mode")

    def served(year: int) -> Column:
        of_year = F.when(F.col("year") == year, F.col("count")).otherwise(0)
        return F.struct(F.sum(of_year).alias("all"), F.sum(F.when(F.col("mode") == mode, of_year).otherwise(0)).alias("mine"))

    zones = counts.groupBy("pu_location_id").agg(
        served(base).alias("then"), F.array(*[F.struct(F.lit(y).alias("year"), served(y).alias("now")) for y in later]).alias("years")
    ).select("then", F.explode("years").alias("later")).select("then", "later.year", "later.now")
    # One row per zone and year.
    year = Window.partitionBy("year")
    total = lambda column: F.sum(column).over(year)
    shares = zones.select(
        "year",
        *[total(f"{t}.{c}").alias(f"{t}_{c}") for t in ("then", "now") for c in ("all", "mine")],
        F.try_divide("then.all", total("then.all")).alias("weight_then"),
        F.try_divide("now.all", total("now.all")).alias("weight_now"),
        F.coalesce(F.try_divide("then.mine", "then.all"), F.try_divide("now.mine", "now.all")).alias("share_then"),
        F.coalesce(F.try_divide("now.mine", "now.all"), F.try_divide("then.mine", "then.all")).alias("share_now"),
    ).where("then_all > 0 and now_all > 0")
    grown = (F.col("weight_now") - F.col("weight_then")) * (F.col("share_now") + F.col("share_then")) / 2
    switched = (F.col("share_now") - F.col("share_then")) * (F.col("weight_now") + F.col("weight_then")) / 2
    change = F.first("now_mine") / F.first("now_all") - F.first("then_mine") / F.first("then_all")
    return shares.groupBy("year").agg(
        (100 * change).alias("change_pts"), (100 * F.sum(grown)).alias("growth_pts"), (100 * F.sum(switched)).alias("switching_pts")
    ).orderBy("year")
