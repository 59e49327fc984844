"""The raw -> silver -> gold build.

Silver builds are narrow (scan, filter, project, write: no shuffle), so they
scale with the number of read splits.  The marts are then built from the
written silver tables: one pass counts trips per (year, month, hour, zone,
mode) into a small checkpointed pre-aggregate, and every mart is rolled up
from it, written and counted back.  Stages run in order and the first failure
stops the build; every table is written with ``overwrite``, so a rerun,
including one after a failed run, rebuilds the same tables.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow
from tripmarts.operators.conform import silver, stack
from tripmarts.plans import marts as M
from tripmarts.sources.feeds import RIDESHARE, YELLOW
from tripmarts.sources.sinks import SplitSize, audit_count, materialize, read_back, write_table
from tripmarts.sources.tables import RawTables, zone_dimension

log = logging.getLogger(__name__)

# Read-split cap for the highly compressed rideshare feed, for executors whose
# Parquet writers run short of memory.  Smaller splits mean more tasks, so it
# is opt-in.
RIDESHARE_SPLIT_BYTES = 32 * 1024 * 1024

# Names of the written tables, in build order.
BUILD_ORDER = (
    "yellow",
    "fhvhv",
    "trips_by_year",
    "trips_by_period",
    "trips_by_hour",
    "trips_by_zone",
    "mode_shift_yoy",
)


def silver_yellow(raw: RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Silver yellow: each schema vintage conformed alone, stacked, windowed."""
    return silver(list(raw.yellow_vintages), YELLOW, window)


def silver_rideshare(raw: RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Silver rideshare: conformed to the yellow silver names, windowed."""
    return silver(list(raw.rideshare_vintages), RIDESHARE, window)


def build_table(
    df: DataFrame,
    path: str,
    *,
    split_bytes: int | None = None,
    max_records_per_file: int | None = None,
    files: int | None = None,
    partition_by: tuple[str, ...] = (),
) -> int:
    """Write ``df`` at ``path`` (replacing it) and return the re-read row count."""
    spark = df.sparkSession
    with SplitSize(spark, split_bytes):
        write_table(df, path, partition_by=partition_by, files=files, max_records_per_file=max_records_per_file)
    return audit_count(spark, path, None if partition_by else df.schema)


@dataclass
class BuildReport:
    """What a build wrote: row counts read back and seconds per table."""

    root: str
    row_counts: dict[str, int] = field(default_factory=dict)
    seconds: dict[str, float] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return table_location(self.root, table)

    def as_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, self.row_counts[t]) for t in BUILD_ORDER if t in self.row_counts]
        return spark.createDataFrame(rows, "table string, row_count bigint")

    def with_trips(self, spark: SparkSession) -> DataFrame:
        """``table, row_count, trips``: also how many trips each stored table stands for."""
        parts = []
        for table, rows in self.row_counts.items():
            stored = read_back(spark, self.path(table))
            counted = [c for c in ("count", "trips") if c in stored.columns]
            trips = F.coalesce(F.sum(counted[0]), F.lit(0)) if counted else F.count(F.lit(1))
            parts.append(stored.agg(trips.alias("trips")).select(F.lit(table).alias("table"), F.lit(rows).cast("bigint").alias("row_count"), "trips"))
        return stack(parts)


def table_location(root: str, table: str) -> str:
    layer = "staging" if table in ("yellow", "fhvhv") else "marts"
    return f"{root.rstrip('/')}/{layer}/{table}"


def mart_rollups(counts: DataFrame, zones: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """How to roll each stored mart up from the pre-aggregate, in build order."""
    return {
        "trips_by_year": lambda: M.yellow_years_from_counts(counts),
        "trips_by_period": lambda: M.period_from_counts(counts),
        "trips_by_hour": lambda: M.hour_from_counts(counts),
        "trips_by_zone": lambda: M.zone_from_counts(counts, zones),
        "mode_shift_yoy": lambda: M.shift_from_counts(counts),
    }


def build_from_silver(
    yellow_rows: DataFrame,
    rideshare_rows: DataFrame,
    zones: DataFrame,
    root: str,
    *,
    rideshare_split_bytes: int | None = None,
) -> BuildReport:
    """Store both silver tables under ``root`` and build the five marts from what was stored.

    ``zones`` is the zone dimension.  Seconds per table are logged and kept in the report, outside
    the row counts.
    """
    spark, report = yellow_rows.sparkSession, BuildReport(root)

    def stage(table: str, make) -> None:
        t0 = time.perf_counter()
        report.row_counts[table] = make(report.path(table))
        report.seconds[table] = round(time.perf_counter() - t0, 3)
        log.info("built %s: %d rows in %.1f s", table, report.row_counts[table], report.seconds[table])

    stage("yellow", lambda p: build_table(yellow_rows, p))
    stage("fhvhv", lambda p: build_table(rideshare_rows, p, split_bytes=rideshare_split_bytes))
    yellow = read_back(spark, report.path("yellow"), yellow_rows.schema)
    rideshare = read_back(spark, report.path("fhvhv"), rideshare_rows.schema)
    trips = M.trips_with_mode({"yellow": yellow, "rideshare": rideshare})
    # One pass over the written silver tables feeds all five marts.
    t0 = time.perf_counter()
    counts = materialize(M.hourly_zone_counts(trips))
    report.seconds["hourly_zone_counts"] = round(time.perf_counter() - t0, 3)
    # Each mart's plan is made inside its own stage, so a failure (a bad zone
    # id, say) stops the build exactly there.
    rollups = mart_rollups(counts, zones)
    for name, make in rollups.items():
        stage(name, lambda p, make=make: build_table(make(), p))
    return report


def full_build(
    spark: SparkSession,
    raw: RawTables,
    root: str,
    window: StudyWindow = DEFAULT_WINDOW,
    *,
    rideshare_split_bytes: int | None = None,
) -> BuildReport:
    """Build both silver tables and the five marts under ``root``.

    The marts read the written silver tables, not the raw rows.
    ``rideshare_split_bytes`` caps read splits for the rideshare silver write
    (e.g. ``RIDESHARE_SPLIT_BYTES`` on executors short of memory); by default
    the session's split size applies.
    """
    return build_from_silver(
        silver_yellow(raw, window),
        silver_rideshare(raw, window),
        zone_dimension(raw.zones),
        root,
        rideshare_split_bytes=rideshare_split_bytes,
    )
