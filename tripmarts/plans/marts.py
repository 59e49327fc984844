"""The gold marts: trip volume by year, month, hour and borough, and mode shares.

Every cross-mode mart reads the tagged trip fact (``trips_with_mode``) and is a
grouped count, so each runs as scan -> partial count -> tiny shuffle -> final
count.  The partial count also absorbs hot keys (one pickup zone may hold a
large share of all trips) before anything leaves a task.

For building several marts at once, ``hourly_zone_counts`` is the shared
pre-aggregate: one count per (year, month, hour, pickup zone, mode), a few
hundred thousand rows at most whatever the trip volume, from which every
cross-mode mart is a cheap roll-up (``marts_from_counts``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts.functions.calendar import pickup_hour, pickup_month, pickup_year
from tripmarts.operators.relational import count_by, join_dimension, sum_by, tag_union, with_change, with_share
from tripmarts.sources.sinks import materialize

# Projection the cross-mode marts need from silver.
MART_COLUMNS = ("pickup_datetime", "pu_location_id")

# Key order of each mart, which is also its sort order.
KEYS = {
    "trips_by_year": ("year",),
    "trips_by_period": ("year", "month", "mode"),
    "trips_by_hour": ("hour", "mode"),
    "trips_by_zone": ("Borough", "mode"),
    "mode_share": ("year", "mode"),
    "mode_shift_yoy": ("year", "mode"),
    "hourly_zone_counts": ("year", "month", "hour", "pu_location_id", "mode"),
    "trip_subtotals": ("year", "Borough", "mode", "all_years", "all_boroughs", "all_modes"),
}


def trips_with_mode(silver_by_mode: Mapping[str, DataFrame], cols: tuple[str, ...] = MART_COLUMNS) -> DataFrame:
    """The trip fact: each silver table projected to ``cols`` plus its ``mode``.

    ``silver_by_mode`` maps a mode label to its silver table, e.g.
    ``{"yellow": silver_yellow, "rideshare": silver_rideshare}``.
    """
    return tag_union(silver_by_mode, cols, "mode")


def _year() -> F.Column:
    return pickup_year("pickup_datetime").alias("year")


def _ordered(name: str, df: DataFrame, ordered: bool) -> DataFrame:
    return df.orderBy(*KEYS[name]) if ordered else df


def trips_by_year(silver_yellow: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Yellow trips per pickup year, from the silver yellow table alone."""
    return _ordered("trips_by_year", count_by(silver_yellow, _year()), ordered)


def trips_by_period(trips: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Trips per pickup year, month and mode; empty months are absent."""
    counts = count_by(trips, _year(), pickup_month("pickup_datetime").alias("month"), "mode")
    return _ordered("trips_by_period", counts, ordered)


def trips_by_hour(trips: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Trips per wall-clock hour of day and mode, pooled over the study years."""
    return _ordered("trips_by_hour", count_by(trips, pickup_hour("pickup_datetime").alias("hour"), "mode"), ordered)


def boroughs_from_zone_counts(zone_counts: DataFrame, zones: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Roll per-zone counts (``pu_location_id, mode, count``) up to boroughs.

    Counting per zone before the join means the join probes a few thousand
    aggregate rows rather than every trip.  The zone dimension
    (``location_id, Borough``) is broadcast behind a size check.  NULL and
    unknown ids drop out (inner join); an id listed twice counts twice.
    """
    joined = join_dimension(zone_counts, zones, "pu_location_id", "location_id")
    out = sum_by(joined, "count", "Borough", "mode")
    return out.orderBy(*KEYS["trips_by_zone"]) if ordered else out


def trips_by_zone(trips: DataFrame, zones: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Pickups per borough (lookup text as stored) and mode."""
    return boroughs_from_zone_counts(count_by(trips, "pu_location_id", "mode"), zones, ordered=ordered)


def trip_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups by year, borough and mode, with every subtotal: ``count`` for each of eight levels.

    A column that a level sums over is NULL and has its flag set (``all_years``, ``all_boroughs``,
    ``all_modes``), which tells a total from zones whose borough is missing.  Trips match zones as
    in ``trips_by_zone``.  They are counted per zone first, so the levels multiply counts, not trips.
    """
    joined = join_dimension(count_by(trips, _year(), "pu_location_id", "mode"), zones, "pu_location_id", "location_id")
    flags = {"year": "all_years", "Borough": "all_boroughs", "mode": "all_modes"}
    totals = joined.cube(*flags).agg(
        *[F.grouping(c).cast("boolean").alias(flag) for c, flag in flags.items()], F.sum("count").cast("bigint").alias("count")
    )
    return totals.select(*flags, *flags.values(), "count")


def shares_from_yearly(yearly: DataFrame) -> DataFrame:
    """``year, mode, count, pct`` from yearly counts per mode."""
    return with_share(yearly, "count", ["year"], "pct").orderBy(*KEYS["mode_share"])


def mode_share(trips: DataFrame) -> DataFrame:
    """Each mode's share of its pickup year's trips, in percent to 1 decimal."""
    return shares_from_yearly(count_by(trips, _year(), "mode"))


def shift_from_yearly(yearly: DataFrame, *, ordered: bool = True) -> DataFrame:
    """``year, mode, trips, pct, change_vs_prev_pts`` from yearly counts.

    The change subtracts the already rounded shares of the mode's previous
    present year (2025 against 2020).  Both windows run on the yearly
    aggregate, a handful of rows.
    """
    shares = with_share(yearly, "count", ["year"], "pct")
    changed = with_change(shares, "pct", ["mode"], "year", "change_vs_prev_pts")
    out = changed.select("year", "mode", F.col("count").alias("trips"), "pct", "change_vs_prev_pts")
    return out.orderBy(*KEYS["mode_shift_yoy"]) if ordered else out


def yearly_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup year and mode."""
    return count_by(trips, _year(), "mode")


def mode_shift_yoy(trips: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Yearly trips and share per mode, and the change since its previous checkpoint."""
    return shift_from_yearly(count_by(trips, _year(), "mode"), ordered=ordered)


def hourly_zone_counts(trips: DataFrame, *more: str) -> DataFrame:
    """The shared pre-aggregate: trips per year, month, hour, pickup zone and mode (and ``more`` columns).

    NULL and unknown zone ids are kept as their own groups, so every mart,
    including the borough mart's losses, can be derived from it.
    """
    return count_by(
        trips,
        _year(),
        pickup_month("pickup_datetime").alias("month"),
        pickup_hour("pickup_datetime").alias("hour"),
        "pu_location_id",
        "mode",
        *more,
    )


def period_from_counts(counts: DataFrame) -> DataFrame:
    """``trips_by_period`` rolled up from ``hourly_zone_counts``."""
    return sum_by(counts, "count", "year", "month", "mode")


def hour_from_counts(counts: DataFrame) -> DataFrame:
    """``trips_by_hour`` rolled up from ``hourly_zone_counts``."""
    return sum_by(counts, "count", "hour", "mode")


def zone_from_counts(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """``trips_by_zone`` rolled up from ``hourly_zone_counts`` and joined to boroughs."""
    return boroughs_from_zone_counts(sum_by(counts, "count", "pu_location_id", "mode"), zones, ordered=False)


def shift_from_counts(counts: DataFrame) -> DataFrame:
    """``mode_shift_yoy`` rolled up from ``hourly_zone_counts``."""
    return shift_from_yearly(sum_by(counts, "count", "year", "mode"), ordered=False)


def marts_from_counts(counts: DataFrame, zones: DataFrame, *, ordered: bool = True) -> dict[str, DataFrame]:
    """The four cross-mode marts rolled up from ``hourly_zone_counts``.

    ``counts`` should be materialized (see ``materialize``) when several marts
    are computed from it, so the trip fact is scanned once.
    """
    marts = {
        "trips_by_period": period_from_counts(counts),
        "trips_by_hour": hour_from_counts(counts),
        "trips_by_zone": zone_from_counts(counts, zones),
        "mode_shift_yoy": shift_from_counts(counts),
    }
    if ordered:
        marts = {name: df.orderBy(*KEYS[name]) for name, df in marts.items()}
    return marts


# Columns of the stacked single-pass result, in order.
STACKED_COLUMNS = (
    ("mart", "string"),
    ("year", "int"),
    ("month", "int"),
    ("hour", "int"),
    ("Borough", "string"),
    ("mode", "string"),
    ("count", "bigint"),
    ("pct", "double"),
    ("change_vs_prev_pts", "double"),
)


def stack_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union marts of different shapes under one schema with a ``mart`` label.

    Columns a mart lacks are NULL; ``trips`` is carried in ``count``.
    """
    out = None
    for name, df in marts.items():
        if "trips" in df.columns:
            df = df.withColumnRenamed("trips", "count")
        cols = [
            F.lit(name).alias("mart")
            if c == "mart"
            else (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
            for c, t in STACKED_COLUMNS
        ]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def yellow_years_from_counts(counts: DataFrame) -> DataFrame:
    """``trips_by_year`` rolled up from the pre-aggregate's yellow rows."""
    return sum_by(counts.filter(F.col("mode") == "yellow"), "count", "year")


def marts_single_scan(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The four cross-mode marts from one pass over the trip fact, stacked.

    The pre-aggregate is computed once and checkpointed (a few hundred
    thousand rows at most); the four roll-ups read it, so each silver table
    is scanned once however the optimizer rewrites the branches.
    """
    counts = materialize(hourly_zone_counts(trips))
    return stack_marts(marts_from_counts(counts, zones, ordered=False))
