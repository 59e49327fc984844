"""A small weighted sample of trips from which totals of all trips can be estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import pickup_month, pickup_year
from tripmarts.plans.refunds import repeat_rows
from tripmarts.sources.sinks import materialize

STRATUM = ("year", "month", "mode")
ONE_IN = 100
SEED = 42
# Lots are counted in this many bins per stratum, as a power of two.
_BINS_LOG2 = 12


def stratified_sample(trips: DataFrame, one_in: int = ONE_IN, seed: int = SEED) -> DataFrame:
    """One trip in ``one_in`` of each pickup month and mode, rounded up, with its ``weight``.

    Each trip draws a lot from a hash of its values, of which copy it is of equal trips, and of the
    seed; the lowest lots of a stratum are drawn.  So the sample doesn't depend on the order or the
    files of the trips.  Weights of a stratum add up to its number of trips.

    The limit is found from counts per bin of lots, and only the bin that it falls into is sorted.
    """
    columns = trips.columns
    equal = trips.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    lots = repeat_rows(equal, "_rows", "_copy").select(
        pickup_year("pickup_datetime").alias("year"),
        pickup_month("pickup_datetime").alias("month"),
        *columns,
        F.xxhash64(F.lit(seed), *columns, "_copy").alias("_lot"),
    ).withColumn("_bin", F.shiftrightunsigned("_lot", 64 - _BINS_LOG2))
    counts = materialize(lots.groupBy(*STRATUM, "_bin").agg(F.count(F.lit(1)).alias("_n")))
    stratum = Window.partitionBy(*STRATUM)
    all_trips = F.sum("_n").over(stratum)
    bins = counts.select(
        *STRATUM, "_bin",
        (F.sum("_n").over(stratum.orderBy("_bin")) - F.col("_n")).alias("_before"),
        F.ceil(all_trips / one_in).alias("_drawn"),
        (all_trips / F.ceil(all_trips / one_in)).alias("weight"),
    ).where("_before < _drawn")
    place = F.row_number().over(Window.partitionBy(*STRATUM, "_bin").orderBy(F.shiftleft("_lot", _BINS_LOG2), *columns))
    # A few dozen bins of each stratum, one in a hundred of all.
    drawn = lots.join(F.broadcast(bins), [*STRATUM, "_bin"]).withColumn("_place", place).where(F.col("_before") + F.col("_place") <= F.col("_drawn"))
    return drawn.select(*STRATUM, "weight", *[c for c in columns if c not in STRATUM])
