"""Silver without bad rows, which are set aside under a reason, and what that does to the findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow
from tripmarts.operators.conform import silver
from tripmarts.plans import findings
from tripmarts.plans import marts as M
from tripmarts.plans.refunds import SAME, repeat_rows
from tripmarts.sources.feeds import FeedSpec


def judged_rows(raw_parts: list[DataFrame], spec: FeedSpec, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """All silver rows of a feed with ``reason``: the first that fits, or NULL for clean rows.

    ``repeat`` is a copy beyond the first of an equal raw row, ``no_duration`` a trip without a later
    dropoff, ``refund`` a fare below 0, and ``refunded`` a trip that a refund of its own cancels.
    Refunds are paired as in ``refunds.match_refunds``, among rows that the first two reasons left.
    """
    counted = [part.groupBy(*part.columns).agg(F.count(F.lit(1)).alias("copies")) for part in raw_parts]
    rows = silver(counted, spec, window, keep=("copies",))
    ended = F.coalesce(F.col("dropoff_datetime") > F.col("pickup_datetime"), F.lit(False))
    refund = F.coalesce(F.col("fare_amount") < 0, F.lit(False))
    repeats = repeat_rows(rows.where("copies > 1").withColumn("more", F.col("copies") - 1), "more", "number").drop("more", "number")
    alike = Window.partitionBy(*SAME, F.abs(F.round(F.col("fare_amount") * 100)))
    priced = rows.where(ended & F.col("fare_amount").isNotNull()).select(
        "*", F.count_if(refund).over(alike).alias("refunds"), F.row_number().over(alike.orderBy(refund)).alias("number")
    )
    reason = F.when(refund, "refund").when(F.col("number") <= F.col("refunds"), "refunded")
    parts = (
        repeats.withColumn("reason", F.lit("repeat")),
        rows.where(~ended).withColumn("reason", F.lit("no_duration")),
        rows.where(ended & F.col("fare_amount").isNull()).withColumn("reason", F.lit(None).cast("string")),
        priced.withColumn("reason", reason).drop("refunds", "number"),
    )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.drop("copies")


def compared_findings(yearly: DataFrame, clean_yearly: DataFrame, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Trips, share and recovery per year and mode, over all rows and over clean ones.

    Both inputs are counts per ``year`` and ``mode``.  A year and mode without clean trips counts as 0.
    """
    keys = ["year", "mode"]
    clean = yearly.select(*keys).join(clean_yearly, keys, "left").select(*keys, F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))

    def figures(counts: DataFrame, prefix: str) -> DataFrame:
        shift = M.shift_from_yearly(counts, ordered=False)
        recovery = findings.recovery_vs_baseline(shift, window).select(*keys, F.col("recovery_pct").alias(f"{prefix}recovery_pct"))
        return shift.select(*keys, *[F.col(c).alias(f"{prefix}{c}") for c in ("trips", "pct")]).join(recovery, keys)

    return figures(yearly, "").join(figures(clean, "clean_"), keys).orderBy(*keys)
