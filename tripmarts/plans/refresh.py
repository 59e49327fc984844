"""Keep stored silver tables and marts current as monthly files are delivered.

Silver and its small pre-aggregate are stored by delivery file.  A refresh replaces the parts of the
delivered files alone and rolls the marts up from the pre-aggregate, so earlier raw files are not
read again.  Every step replaces what it writes: a refresh that was cut off, or is run again
with the same files, ends in the same tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow
from tripmarts.operators.conform import silver
from tripmarts.plans import marts as M
from tripmarts.plans.pipeline import mart_rollups, table_location
from tripmarts.sources.feeds import RIDESHARE, YELLOW
from tripmarts.sources.files import read_if_present
from tripmarts.sources.sinks import materialize, read_back, write_table
from tripmarts.sources.tables import RawTables, zone_dimension

BY_FILE = "source_file"
COUNTS = "year int, month int, hour int, pu_location_id int, mode string, count bigint, source_file string"


def _counts_location(root: str) -> str:
    return f"{root.rstrip('/')}/staging/hourly_zone_counts"


def _feeds(raw: RawTables):
    return ((YELLOW, list(raw.yellow_vintages)), (RIDESHARE, list(raw.rideshare_vintages)))


def _counts(stored: DataFrame, mode: str) -> DataFrame:
    return M.hourly_zone_counts(stored.withColumn("mode", F.lit(mode)), BY_FILE)


def _store_marts(spark: SparkSession, root: str, zones: DataFrame) -> None:
    rollups = mart_rollups(materialize(read_back(spark, _counts_location(root), COUNTS)), zone_dimension(zones))
    # The monthly mart comes last: until all others are done, it shows what a rerun still has to report.
    for name in sorted(rollups, key=lambda n: n == "trips_by_period"):
        write_table(rollups[name](), table_location(root, name))


def store_by_file(spark: SparkSession, raw: RawTables, root: str, window: StudyWindow = DEFAULT_WINDOW) -> None:
    """Build silver and marts from all files of ``raw`` under ``root``, ready for refreshes."""
    counts = []
    for spec, vintages in _feeds(raw):
        rows = silver(vintages, spec, window, keep=(BY_FILE,))
        path = table_location(root, spec.silver_table)
        write_table(rows, path, partition_by=(BY_FILE,))
        counts.append(_counts(read_back(spark, path, rows.schema), spec.mode))
    write_table(counts[0].unionByName(counts[1]), _counts_location(root), partition_by=(BY_FILE,))
    _store_marts(spark, root, raw.zones)


def refresh(spark: SparkSession, delivered: RawTables, root: str, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Bring the tables under ``root`` up to date with the delivered files.

    ``delivered`` holds all rows of those files and no others.  Returns ``year, month, mode,
    count_before, count_after`` for each month whose number of trips changed.
    """
    period = table_location(root, "trips_by_period")
    # The monthly mart is missing if an earlier refresh was cut off while replacing it.
    stored_before = read_if_present(spark, period)
    if stored_before is None:
        stored_before = M.period_from_counts(read_back(spark, _counts_location(root), COUNTS))
    before = materialize(stored_before.withColumnRenamed("count", "count_before"))
    for spec, vintages in _feeds(delivered):
        rows = silver(vintages, spec, window, keep=(BY_FILE,))
        names = {r[0] for part in vintages for r in part.select(BY_FILE).distinct().collect()}
        for name in sorted(names):
            if not re.fullmatch(r"[\w.-]+", name, re.ASCII):
                raise ValueError(f"{name!r} is no delivery file name")
            # Written even if no row is left, so that the file's earlier rows go.
            path = f"{table_location(root, spec.silver_table)}/{BY_FILE}={name}"
            mine = rows.where(F.col(BY_FILE) == name).drop(BY_FILE)
            write_table(mine, path)
            stored = read_back(spark, path, mine.schema).withColumn(BY_FILE, F.lit(name))
            write_table(_counts(stored, spec.mode).drop(BY_FILE), f"{_counts_location(root)}/{BY_FILE}={name}")
    _store_marts(spark, root, delivered.zones)
    after = read_back(spark, period).withColumnRenamed("count", "count_after")
    both = before.join(after, ["year", "month", "mode"], "full").fillna(0, ["count_before", "count_after"])
    changed = both.where("count_before <> count_after")
    return changed.select("year", "month", "mode", "count_before", "count_after").orderBy("year", "month", "mode")
