"""Each mode as a network of routes between zones: its size per period, and its hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import pickup_month, pickup_year
from tripmarts.operators.relational import BROADCAST_ROW_LIMIT, count_by, row_limit_holds
from tripmarts.plans.availability import route
from tripmarts.sources.sinks import materialize

# Size of a route summary, as a power of two.  Estimates have a standard error of 0.8 %.
SUMMARY_LOG2 = 14
# Part of its score that a zone passes on along its routes; the rest is spread evenly.
DAMPING = 0.85
# Scores may be off by this part of their value.
TOLERANCE = 0.0005
# Rounds between two looks at how much scores still move.
_ROUNDS = 5


def route_summaries(trips: DataFrame) -> DataFrame:
    """``year, month, mode, summary``: a sketch of the different routes served in each month.

    A route is a pickup and a dropoff zone, in that order; trips from or to unknown places are left
    out.  Summaries can be merged, so any span of months can be counted without the trips.
    """
    placed = trips.select(
        pickup_year("pickup_datetime").alias("year"), pickup_month("pickup_datetime").alias("month"), "mode", route().alias("route")
    ).where("route is not null")
    # Zone ids have 32 bits.
    number = F.shiftleft(F.col("route.pu_location_id").cast("bigint"), 32) + F.col("route.do_location_id")
    return placed.groupBy("year", "month", "mode").agg(F.hll_sketch_agg(number, F.lit(SUMMARY_LOG2)).alias("summary"))


def distinct_routes(summaries: DataFrame) -> DataFrame:
    """``period, mode, routes``: different routes per month, quarter and year, and in all of them.

    Periods read ``2020-04``, ``2020-Q2``, ``2020`` and ``all``.  They are merged from the monthly
    summaries; a route served in several months counts once.
    """
    year = F.col("year").cast("string")
    periods = F.array(
        F.concat_ws("-", year, F.lpad(F.col("month").cast("string"), 2, "0")),
        F.concat(year, F.lit("-Q"), F.ceil(F.col("month") / 3).cast("string")),
        year,
        F.lit("all"),
    )
    merged = summaries.select(F.explode(periods).alias("period"), "mode", "summary").groupBy("period", "mode").agg(F.hll_union_agg("summary").alias("summary"))
    return merged.select("period", "mode", F.hll_sketch_estimate("summary").cast("double").alias("routes")).orderBy("period", "mode")


def zone_importance(trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``year, mode, location_id, score``: weighted PageRank of the zones, from trips between them.

    In each round a zone passes its score on to the zones where its trips end, in proportion to
    them; zones without pickups spread theirs evenly.  Scores of a year and mode add up to 1.

    Trips are counted per route first, so rounds work on one row per route.  They end when the last
    change, carried on at its slowest possible decay, can't move any score by more than ``tolerance``.
    """
    group = ("year", "mode")
    placed = trips.select(pickup_year("pickup_datetime").alias("year"), "mode", route().alias("route")).where("route is not null")
    flows = materialize(count_by(placed, *group, F.col("route.pu_location_id").alias("source"), F.col("route.do_location_id").alias("zone")))
    zones = flows.select(*group, F.explode(F.array("source", "zone")).alias("zone")).distinct()
    # Every zone also leads to itself, if only with no trips, so that it has a row in each round.
    routes = flows.unionByName(zones.select(*group, F.col("zone").alias("source"), "zone", F.lit(0).cast("bigint").alias("count")))
    picked_up = F.sum("count").over(Window.partitionBy(*group, "source"))
    routes = materialize(routes.select(*group, "source", "zone", F.coalesce(F.try_divide("count", picked_up), F.lit(0.0)).alias("part")))
    sizes = zones.groupBy(*group).agg(F.count(F.lit(1)).alias("zones"))
    scores = materialize(zones.join(sizes, list(group)).select(*group, "zone", "zones", (1 / F.col("zones")).alias("score")))
    small = row_limit_holds(scores, BROADCAST_ROW_LIMIT)
    own = F.col("source") == F.col("zone")

    while True:
        for _ in range(_ROUNDS):
            sources = scores.select(*group, F.col("zone").alias("source"), "zones", "score")
            received = (
                routes.join(F.broadcast(sources) if small else sources, [*group, "source"])
                .groupBy(*group, "zone", "zones")
                .agg(F.sum(F.col("part") * F.col("score")).alias("received"), F.max(F.when(own, F.col("score"))).alias("before"))
            )
            kept_back = 1 - F.sum("received").over(Window.partitionBy(*group))
            score = (1 - damping) / F.col("zones") + damping * (F.col("received") + kept_back / F.col("zones"))
            scores = received.select(*group, "zone", "zones", "before", score.alias("score"))
        scores = materialize(scores)
        moved = scores.groupBy(*group, "zones").agg(F.sum(F.abs(F.col("score") - F.col("before"))).alias("moved"))
        # What is still to come, against the least score that a zone can have.
        off = F.col("moved") * damping / (1 - damping) / ((1 - damping) / F.col("zones"))
        if (moved.agg(F.max(off)).first()[0] or 0.0) <= tolerance:
            return scores.select(*group, F.col("zone").alias("location_id"), "score").orderBy(*group, "location_id")
