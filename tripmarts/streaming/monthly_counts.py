"""Keep monthly trip counts per mode current while trip files stream in.

Each feed's landed files are read as a stream with a declared schema holding
only the pickup column (so schema vintages that differ in other columns
stream together), filtered to the study window and tagged with its mode.  The
running count per (year, month, mode) lives in the streaming state, saved in
the checkpoint; there is no watermark, so a row arriving months late still
adds to its month.  The state holds one entry per month and mode, bounded by
the window, not by the trip volume.

Every micro-batch rewrites the small result table with the complete counts,
so replaying a batch after a failure writes the same table again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow, pickup_month, pickup_year
from tripmarts.operators.conform import in_study_window
from tripmarts.operators.relational import count_by
from tripmarts.sources.feeds import FeedSpec
from tripmarts.sources.sinks import write_table
from tripmarts.streaming.silver_stream import landed_files


@dataclass(frozen=True)
class LandingFolder:
    """Where one feed's files land, and which feed they belong to."""

    path: str
    spec: FeedSpec


def study_trip_stream(
    spark: SparkSession, folders: Mapping[str, LandingFolder], window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """``pickup_datetime, mode`` of study trips from every landing folder, as one stream."""
    out = None
    for mode, folder in folders.items():
        pickup = folder.spec.pickup_column
        schema = T.StructType([T.StructField(pickup, T.TimestampNTZType())])
        rows = landed_files(spark, folder.path, schema, f"{folder.spec.file_prefix}_*.parquet")
        part = in_study_window(
            rows.select(F.col(pickup).cast("timestamp_ntz").alias("pickup_datetime")), "pickup_datetime", window
        ).withColumn("mode", F.lit(mode))
        out = part if out is None else out.unionByName(part)
    return out


def monthly_counts(trips: DataFrame) -> DataFrame:
    """Running ``year, month, mode, count`` over a trip stream."""
    return count_by(
        trips,
        pickup_year("pickup_datetime").alias("year"),
        pickup_month("pickup_datetime").alias("month"),
        "mode",
    )


def start_monthly_counts(
    counts: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain the counts as a Parquet table rewritten by every micro-batch."""

    def publish(batch: DataFrame, _batch_id: int) -> None:
        write_table(batch.coalesce(1), table_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
