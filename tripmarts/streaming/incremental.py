"""Load monthly delivery files into silver in batches, replacing re-delivered files.

The silver table is partitioned by delivery file name, and each load writes
with dynamic partition overwrite: loading a file replaces exactly that file's
partition and leaves every other file's rows alone.  A manifest table (one
small Parquet table, one row per file load) remembers which version of each
file (by modification time and size) is loaded, across runs.

Safety against re-deliveries and interruptions:

* A file is pending when its current version is not in the manifest, so a
  re-delivered file is loaded again and replaces its old rows.
* The manifest row is appended only after the data write has committed.  A
  batch cut off before that leaves its files pending, and the rerun simply
  overwrites their partitions again: no loss, no duplicates.
* Every silver row carries the version it was loaded from, and readers keep
  only rows of each file's latest manifest version, so even a file whose new
  version has no rows in the window hides its old rows.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow
from tripmarts.operators.conform import conform, in_study_window, stack
from tripmarts.operators.relational import BROADCAST_ROW_LIMIT, join_dimension, row_limit_holds
from tripmarts.sources.feeds import RIDESHARE, FeedSpec
from tripmarts.sources.files import FILE_PERIOD_PATTERN, list_deliveries, read_if_present

# One row per file load; ``modified`` is the file time in epoch microseconds.
MANIFEST_SCHEMA = "source_file string, modified bigint, size bigint, batch_id bigint"


def read_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """Every recorded file load (empty before the first load)."""
    try:
        return spark.read.parquet(manifest_dir)
    except AnalysisException as err:
        if (err.getCondition() or "") in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


def current_versions(manifest: DataFrame) -> DataFrame:
    """The latest recorded version of each file: ``source_file, modified, size``."""
    return manifest.groupBy("source_file").agg(
        F.max_by(F.struct("modified", "size"), F.col("batch_id")).alias("v")
    ).select("source_file", "v.modified", "v.size")


def pending_files(spark: SparkSession, landing_dir: str, manifest_dir: str, spec: FeedSpec = RIDESHARE) -> DataFrame:
    """Landed files whose current version is not loaded yet: ``path, source_file, modified, size``."""
    landed = list_deliveries(spark, landing_dir, spec.file_prefix).select(
        "path", F.col("file_name").alias("source_file"), F.unix_micros("modified").alias("modified"), "size"
    )
    loaded = current_versions(read_manifest(spark, manifest_dir))
    return landed.join(loaded, ["source_file", "modified", "size"], "left_anti")


def write_files(
    spark: SparkSession,
    files: Sequence[tuple[str, str, object, int]],
    silver_dir: str,
    spec: FeedSpec = RIDESHARE,
    window: StudyWindow = DEFAULT_WINDOW,
) -> None:
    """Conform the given files' rows and overwrite their partitions in silver.

    ``files`` are ``(path, source_file, modified, size)`` tuples.  Each
    delivery year is read on its own and conformed before the years are
    stacked, so schema drift between years cannot break a batch.  Each row
    carries its file name and the file version it was loaded from.
    """
    versions = spark.createDataFrame(
        [(name, modified, size) for _, name, modified, size in files],
        "version_file string, load_modified bigint, load_size bigint",
    )
    by_year: dict[str, list[str]] = {}
    for path, name, _, _ in files:
        by_year.setdefault(_delivery_year(name), []).append(path)
    parts = [
        conform(spark.read.parquet(*paths).withColumn("__file", F.col("_metadata.file_name")), spec, keep=("__file",))
        for _, paths in sorted(by_year.items())
    ]
    rows = in_study_window(stack(parts), "pickup_datetime", window).withColumnRenamed("__file", "source_file")
    stamped = join_dimension(rows, versions, "source_file", "version_file")
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(silver_dir)
    )


def _delivery_year(name: str) -> str:
    found = re.search(FILE_PERIOD_PATTERN, name)
    return found.group(1) if found else ""


def record_loads(
    spark: SparkSession, files: Sequence[tuple[str, str, object, int]], manifest_dir: str, batch_id: int
) -> None:
    """Append the loaded file versions to the manifest."""
    rows = [(name, modified, size, batch_id) for _, name, modified, size in files]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(manifest_dir)


def load_pending(
    spark: SparkSession,
    landing_dir: str,
    silver_dir: str,
    manifest_dir: str,
    spec: FeedSpec = RIDESHARE,
    window: StudyWindow = DEFAULT_WINDOW,
) -> list[str]:
    """Load every pending landed file as one batch; return the loaded file names."""
    files = [
        (r.path, r.source_file, r.modified, r.size)
        for r in pending_files(spark, landing_dir, manifest_dir, spec).collect()
    ]
    if not files:
        return []
    write_files(spark, files, silver_dir, spec, window)
    record_loads(spark, files, manifest_dir, time.time_ns())
    return sorted(f[1] for f in files)


def read_silver(spark: SparkSession, silver_dir: str, manifest_dir: str, spec: FeedSpec = RIDESHARE) -> DataFrame:
    """Silver rows of each file's latest loaded version, with ``source_file``.

    Empty (with the silver columns) while no loaded row lies in the window.
    """
    stored = read_if_present(spark, silver_dir)
    if stored is None:
        schema = ", ".join(f"{c.target} {c.dtype}" for c in spec.columns) + ", source_file string"
        return spark.createDataFrame([], schema)
    latest = current_versions(read_manifest(spark, manifest_dir)).select(
        "source_file", F.col("modified").alias("load_modified"), F.col("size").alias("load_size")
    )
    side = F.broadcast(latest) if row_limit_holds(latest, BROADCAST_ROW_LIMIT) else latest
    kept = stored.join(side, ["source_file", "load_modified", "load_size"], "left_semi")
    return kept.select(*spec.silver_columns, "source_file")
