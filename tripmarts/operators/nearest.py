"""For each row, the row of another table with the same key that is closest in time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import wall_clock_micros


def _hour_number(at: Column) -> Column:
    """Hours on the wall clock since 1970."""
    return F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")) * 24 + F.hour(at)


def nearest_in_time(
    df: DataFrame, others: DataFrame, key: str, at: str, values: tuple[str, ...], name: str = "nearest"
) -> DataFrame:
    """Add to each row of ``df`` the struct ``name`` (``at`` and ``values``) of its nearest other row.

    Both tables need the columns ``key`` and ``at`` (a wall-clock time).  The nearest row may lie
    before or after, however far away.  Of equally near ones the earlier wins, then the one with the
    smallest ``values``.  The struct is NULL where ``key`` or ``at`` is, or no other row has the key.

    Rows meet by key and hour, so a key that holds much of a table is spread over many tasks.  Each
    hour with rows of ``df`` also gets the last other row before it and the first one after it.
    These are found on one summary row per key and hour.
    """
    struct = lambda *cols: F.struct(F.col("at"), *cols)
    offers = (
        others.select(F.col(key).alias("key"), F.col(at).alias("at"), F.struct(*values).alias("value"))
        .where("key is not null and at is not null")
        .groupBy("key", "at")
        .agg(F.min("value").alias("value"))
        .select("key", _hour_number(F.col("at")).alias("hour"), "at", struct(*[F.col(f"value.{v}") for v in values]).alias("offer"))
    )
    given = df.select(F.col(key).alias("key"), F.col(at).alias("at"), F.struct(*[c for c in df.columns if c != name]).alias("row"))
    known = F.col("key").isNotNull() & F.col("at").isNotNull()
    asked = given.where(known).select("key", _hour_number(F.col("at")).alias("hour"), "at", "row")

    hours = (
        offers.select("key", "hour", "offer")
        .unionByName(asked.select("key", "hour"), allowMissingColumns=True)
        .groupBy("key", "hour")
        .agg(F.min("offer").alias("first"), F.max("offer").alias("last"), F.count_if(F.col("offer").isNull()).alias("asked"))
    )
    earlier, later = (
        Window.partitionBy("key").orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("hour"), F.desc("hour"))
    )
    around = F.array(F.last("last", ignorenulls=True).over(earlier), F.last("first", ignorenulls=True).over(later))
    carried = (
        hours.select("key", "hour", "asked", around.alias("around"))
        .where("asked > 0")
        .select("key", "hour", F.explode("around").alias("offer"))
        .where("offer is not null")
        .select("key", "hour", "offer.at", "offer")
    )
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (asked, offers, carried))
    # At one moment offers come first, in both directions.
    row_last = F.col("row").isNotNull()
    before, after = (
        F.last("offer", ignorenulls=True).over(Window.partitionBy("key", "hour").orderBy(order, row_last).rowsBetween(Window.unboundedPreceding, 0))
        for order in (F.asc("at"), F.desc("at"))
    )
    found = events.select("row", "at", before.alias("before"), after.alias("after")).where(row_last)
    nearer = F.col("after").isNull() | (wall_clock_micros("before.at", "at") <= wall_clock_micros("at", "after.at"))
    matched = found.select("row.*", F.when(nearer, F.col("before")).otherwise(F.col("after")).alias(name))
    unmatched = given.where(~known).select("row.*", F.lit(None).cast(matched.schema[name].dataType).alias(name))
    return matched.unionByName(unmatched)
