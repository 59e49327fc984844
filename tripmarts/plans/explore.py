"""First-look queries over raw tables: profile, preview, long trips, year counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow, pickup_year
from tripmarts.operators.conform import stack
from tripmarts.operators.relational import count_by


def table_profile(df: DataFrame) -> DataFrame:
    """``column, type, row_count``: one row per column as read, with the table's row count.

    One aggregate job counts the rows; the column list is attached to that
    single row with a generator, so no join is needed.
    """
    fields = F.array(
        *[
            F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"))
            for f in df.schema.fields
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(fields), "row_count")


def table_sample(df: DataFrame, n: int = 5) -> DataFrame:
    """A few raw rows for a first look."""
    return df.limit(n)


# Columns of the raw yellow preview.
PREVIEW_COLUMNS = ("tpep_pickup_datetime", "trip_distance", "total_amount", "PULocationID")


def trip_preview(yellow_parts: Sequence[DataFrame], n: int = 10, cols: Sequence[str] = PREVIEW_COLUMNS) -> DataFrame:
    """``n`` raw yellow rows projected to ``cols``, values unchanged.

    A first look, so it reads as little as possible: Spark's limit scans the
    first read split and stops as soon as it has ``n`` rows, whatever the
    table size.  Which rows appear is not specified.
    """
    return stack([p.select(*cols) for p in yellow_parts]).limit(n)


def long_trips(yellow_parts: Sequence[DataFrame], min_miles: float = 10.0) -> DataFrame:
    """Raw yellow trips strictly longer than ``min_miles``: distance and total charge.

    No time filter and no limit; the threshold is pushed into each scan.
    """
    cols = ("trip_distance", "total_amount")
    return stack([p.select(*cols).filter(F.col("trip_distance") > F.lit(min_miles)) for p in yellow_parts])


def raw_study_year_counts(
    yellow_parts: Sequence[DataFrame],
    ts: str = "tpep_pickup_datetime",
    window: StudyWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Raw yellow rows per study year, whole years (no cutoff date)."""
    whole = window.whole_years()
    rows = stack([p.select(ts).filter(whole.contains(ts)) for p in yellow_parts])
    return count_by(rows, pickup_year(ts).alias("year")).orderBy("year")


def raw_year_counts(yellow_parts: Sequence[DataFrame], ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Raw yellow rows per pickup year, unfiltered; NULL pickups form a NULL year."""
    rows = stack([p.select(ts) for p in yellow_parts])
    return count_by(rows, pickup_year(ts).alias("year")).orderBy(F.col("year").asc_nulls_first())
