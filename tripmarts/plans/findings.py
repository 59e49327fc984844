"""Analyses over the marts: monthly averages, recovery, concentration, peaks.

Each takes a mart (a few dozen rows) and adds windows or pivots on it, so none
of them touches trip-level data again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow, pickup_year
from tripmarts.functions.ratios import percent, ratio
from tripmarts.operators.relational import count_by, join_dimension, with_baseline_change, with_share


def _months_of(year: Column, window: StudyWindow) -> Column:
    """Calendar months of ``year`` inside the window, from the window itself."""
    expr = None
    for y, n in sorted(window.months_per_year().items()):
        expr = (F.when(year == y, F.lit(n)) if expr is None else expr.when(year == y, F.lit(n)))
    return expr if expr is not None else F.lit(None).cast("int")


def monthly_average(shift: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """``year, mode, trips, months, trips_per_month`` from ``mode_shift_yoy``.

    Months come from the window (11 for a 2019 that starts in February), not
    from the data, so a year with empty months still divides by all of them.
    """
    with_months = shift.select("year", "mode", "trips", _months_of(F.col("year"), window).alias("months"))
    return with_months.withColumn(
        "trips_per_month", ratio(F.col("trips"), F.col("months"))
    ).orderBy("year", "mode")


def recovery_vs_baseline(shift: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """``year, mode, trips_per_month, recovery_pct`` against the baseline year.

    The percent compares unrounded monthly averages, in one division of whole numbers so that
    ties round exactly; it is NULL for a mode with no baseline-year trips.
    """
    base = window.baseline_year()
    months = _months_of(F.col("year"), window)
    base_months = window.months_per_year()[base]
    base_trips = F.max(F.when(F.col("year") == base, F.col("trips"))).over(Window.partitionBy("mode"))
    per_month = shift.select("year", "mode", "trips", months.alias("months"), base_trips.alias("base_trips"))
    return per_month.select(
        "year",
        "mode",
        F.round(F.try_divide(F.col("trips"), F.col("months")), 1).alias("trips_per_month"),
        percent(F.col("trips") * base_months, F.col("base_trips") * F.col("months")).alias("recovery_pct"),
    ).orderBy("year", "mode")


def share_vs_baseline(shift: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """``year, mode, pct, change_vs_baseline_pts``: rounded share minus the baseline share."""
    base = window.baseline_year()
    out = with_baseline_change(
        shift.select("year", "mode", "pct"), "pct", ["mode"], "year", base, "change_vs_baseline_pts"
    )
    return out.orderBy("year", "mode")


def borough_concentration(by_zone: DataFrame) -> DataFrame:
    """Each borough's share of one mode's matched pickups (from ``trips_by_zone``)."""
    return with_share(by_zone, "count", ["mode"], "pct").orderBy("Borough", "mode")


def borough_mode_share(by_zone: DataFrame) -> DataFrame:
    """Each mode's share of one borough's matched pickups; NULL Borough is one borough."""
    return with_share(by_zone, "count", ["Borough"], "pct").orderBy("Borough", "mode")


def peak_trough_hours(by_hour: DataFrame) -> DataFrame:
    """``mode, kind, hour, count``: busiest and quietest hour per mode.

    Only hours with trips compete (absent hours are not zero); ties go to
    the earliest hour.
    """
    by_mode = Window.partitionBy("mode")
    peak = F.row_number().over(by_mode.orderBy(F.col("count").desc(), F.col("hour").asc()))
    trough = F.row_number().over(by_mode.orderBy(F.col("count").asc(), F.col("hour").asc()))
    ranked = by_hour.select("mode", "hour", "count", peak.alias("peak_rank"), trough.alias("trough_rank"))
    picked = ranked.filter((F.col("peak_rank") == 1) | (F.col("trough_rank") == 1))
    kinds = F.filter(
        F.array(
            F.when(F.col("peak_rank") == 1, F.lit("peak")),
            F.when(F.col("trough_rank") == 1, F.lit("trough")),
        ),
        lambda k: k.isNotNull(),
    )
    return (
        picked.select("mode", F.explode(kinds).alias("kind"), "hour", "count")
        .orderBy("mode", "kind")
    )


def hourly_dominance(by_hour: DataFrame, modes: tuple[str, str] = ("rideshare", "yellow")) -> DataFrame:
    """``hour, rideshare, yellow, ratio``: trips of the first mode per trip of the second."""
    num, den = modes
    wide = by_hour.groupBy("hour").pivot("mode", list(modes)).agg(F.sum("count"))
    return wide.select(
        "hour",
        F.col(num).cast("bigint").alias(num),
        F.col(den).cast("bigint").alias(den),
        ratio(F.col(num), F.col(den)).alias("ratio"),
    ).orderBy("hour")


def borough_recovery(trips: DataFrame, zones: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """``Borough, mode, trips_<base>, trips_<latest>, recovery_pct`` per borough and mode.

    Latest-year monthly pickups as a percent of baseline-year monthly pickups,
    over trips matched to zones exactly as in the borough mart.  Trips are
    counted per (year, zone, mode) before the join, so the join probes only
    the aggregate.
    """
    base, latest = window.baseline_year(), window.latest_year()
    months = window.months_per_year()
    yr = pickup_year("pickup_datetime")
    per_zone = count_by(
        trips.filter(yr.isin(base, latest)), yr.alias("year"), "pu_location_id", "mode"
    )
    matched = join_dimension(per_zone, zones, "pu_location_id", "location_id")
    base_col, latest_col = f"trips_{base}", f"trips_{latest}"
    wide = matched.groupBy("Borough", "mode").agg(
        F.sum(F.when(F.col("year") == base, F.col("count")).otherwise(0)).cast("bigint").alias(base_col),
        F.sum(F.when(F.col("year") == latest, F.col("count")).otherwise(0)).cast("bigint").alias(latest_col),
    )
    rate = percent(F.col(latest_col) * months[base], F.col(base_col) * months[latest])
    return wide.withColumn("recovery_pct", rate).orderBy("Borough", "mode")
