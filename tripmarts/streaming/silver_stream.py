"""Conform monthly rideshare files continuously as they land in a watched folder.

The stream reads new files with a declared schema (never inferred), applies
the same conform and study-window filter as the batch silver build, and
appends to a Parquet silver table.  Progress lives in the checkpoint folder
and the file sink's commit log, so a stopped stream restarts where it left
off and no file is written twice.  Pickup time alone decides what is kept:
there is no watermark and late files are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow
from tripmarts.operators.conform import silver
from tripmarts.sources.feeds import RIDESHARE, RIDESHARE_RAW_SCHEMA, FeedSpec


def landed_files(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    pattern: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of newly landed Parquet files matching ``pattern``.

    Files count however old they are: one that is moved into the folder keeps its modification time.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def silver_stream(
    spark: SparkSession,
    landing_dir: str,
    spec: FeedSpec = RIDESHARE,
    schema: StructType = RIDESHARE_RAW_SCHEMA,
    window: StudyWindow = DEFAULT_WINDOW,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Silver rows of a feed's landed files, as a streaming DataFrame.

    The declared schema must match the physical types of every file the
    stream picks up.  When a later delivery year changes a type, give each
    schema vintage its own stream with ``pattern`` (for example
    ``fhvhv_tripdata_2025-*.parquet``) and its own checkpoint.
    """
    name_filter = pattern or f"{spec.file_prefix}_*.parquet"
    raw = landed_files(spark, landing_dir, schema, name_filter, max_files_per_trigger)
    return silver([raw], spec, window)


def start_silver_sink(
    rows: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a silver stream to a Parquet table, exactly once per landed row.

    ``available_now`` processes everything landed so far and stops;
    otherwise the query keeps polling every ``processing_time``.
    """
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
