"""The rideshare companies compared: trips, what drivers get, how long riders wait."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import pickup_year, wall_clock_micros
from tripmarts.operators.relational import count_by, with_share
from tripmarts.sources.sinks import materialize

KEYS = ("year", "hvfhs_license_num")


def licensee_scorecard(rides: DataFrame) -> DataFrame:
    """``year, hvfhs_license_num, trips, pct, driver_pay_pct, median_wait_seconds`` from raw rideshare rows.

    ``driver_pay_pct`` compares sums over rides with both amounts, and is NULL where fares add up to
    0.  The median wait (request to pickup, which may be negative) is a nearest rank: of n waits the
    one at n/2, rounded up.  It is read from counts per wait, so no task sorts a company's rides.
    """
    year = pickup_year("pickup_datetime").alias("year")
    both = F.col("driver_pay").isNotNull() & F.col("base_passenger_fare").isNotNull()
    exact = lambda c: F.sum(F.when(both, F.col(c).cast("decimal(20, 2)")))
    totals = rides.groupBy(year, KEYS[1]).agg(
        F.count(F.lit(1)).alias("trips"), exact("driver_pay").alias("pay"), exact("base_passenger_fare").alias("fares")
    )
    wait: Column = wall_clock_micros("request_datetime", "pickup_datetime").alias("wait")
    waits = materialize(count_by(rides.where("request_datetime is not null"), year, KEYS[1], wait))
    company = Window.partitionBy(*KEYS)
    ranked = waits.select(*KEYS, "wait", F.sum("count").over(company.orderBy("wait")).alias("up_to"), F.sum("count").over(company).alias("all"))
    medians = ranked.where("2 * up_to >= all").groupBy(
        F.col("year").alias("of_year"), F.col(KEYS[1]).alias("of_company")
    ).agg((F.min("wait") / 1_000_000).alias("median_wait_seconds"))
    shares = with_share(totals, "trips", ["year"])
    # Licences are codes; a missing one is a company of its own.
    same = (F.col("year") == F.col("of_year")) & F.col(KEYS[1]).eqNullSafe(F.col("of_company"))
    return shares.join(medians, same, "left").select(
        *KEYS, "trips", "pct",
        F.try_divide(100 * F.col("pay").cast("double"), F.col("fares").cast("double")).alias("driver_pay_pct"),
        "median_wait_seconds",
    ).orderBy(*KEYS)
