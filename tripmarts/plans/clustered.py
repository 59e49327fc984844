"""Store trips so that filters on zone and on time both skip most files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.calendar import pickup_month, pickup_year
from tripmarts.sources.sinks import materialize

# Each column is cut into this many slices of about equal row counts, as a power of two.
SLICES_LOG2 = 4


def _slice_number(value: Column, cuts: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [F.when(value >= c, 1).otherwise(0) for c in cuts], F.lit(0))


def interleaved(df: DataFrame, columns: dict[str, Column], slices_log2: int = SLICES_LOG2) -> Column:
    """A number whose binary digits come in turn from the slice numbers of all ``columns``.

    Rows with close numbers are close in every column.  Slices are cut at quantiles of the data,
    so a value that is very common takes several of them.  NULL values go to the first slice.
    """
    numbers = df.select(*[c.cast("double").alias(name) for name, c in columns.items()])
    parts = 1 << slices_log2
    cuts = numbers.approxQuantile(list(columns), [i / parts for i in range(1, parts)], 0.002)
    out = F.lit(0)
    for place, (value, at) in enumerate(zip(columns.values(), cuts)):
        number = _slice_number(value.cast("double"), at)
        for digit in range(slices_log2):
            out = out + F.shiftleft(F.shiftright(number, digit).bitwiseAND(1), digit * len(columns) + place)
    return out


def clustered(trips: DataFrame, files: int) -> DataFrame:
    """The trips in ``files`` partitions of similar row counts, each from few zones and few months."""
    day = F.datediff(F.to_date("pickup_datetime"), F.lit("1970-01-01").cast("date"))
    key = interleaved(trips, {"day": day, "zone": F.col("pu_location_id")})
    dealt = trips.select("*", key.alias("_key")).repartitionByRange(files, "_key", "pickup_datetime")
    return dealt.drop("_key")


def skipped_files(stored: DataFrame) -> DataFrame:
    """``filter, value, trips, skipped_pct``: how many files a filter on one zone or one month skips.

    ``stored`` was read from files.  A file is skipped if the value lies outside the file's smallest
    and largest one.  The files that remain are counted by a running sum over where files' ranges
    begin and end, which takes two rows per file.
    """
    month = pickup_year("pickup_datetime") * 12 + pickup_month("pickup_datetime") - 1
    per_file = stored.groupBy(F.col("_metadata.file_path").alias("file"), "pu_location_id", month.alias("month")).agg(F.count(F.lit(1)).alias("trips"))
    values = F.array(*[F.struct(F.lit(f).alias("filter"), F.col(c).alias("at")) for f, c in (("zone", "pu_location_id"), ("month", "month"))])
    held = materialize(per_file.select("file", "trips", F.explode(values).alias("v")).groupBy("file", "v.filter", "v.at").agg(F.sum("trips").alias("trips")))
    files = held.select("file").distinct().count()
    ranges = held.where("at is not null").groupBy("file", "filter").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    # At one value, ranges that begin there already count and ranges that end there still do.
    ends = F.array(*[F.struct(F.col(c).alias("at"), F.lit(o).alias("turn"), F.lit(s).alias("step")) for c, o, s in (("low", 0, 1), ("high", 2, -1))])
    marks = ranges.select("filter", F.explode(ends).alias("end")).select("filter", "end.*")
    found = held.where("at is not null").groupBy("filter", "at").agg(F.sum("trips").alias("trips"))
    asked = found.select("filter", "at", F.lit(1).alias("turn"), F.lit(0).alias("step"), "trips")
    read = F.sum("step").over(Window.partitionBy("filter").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0))
    year_month = F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1)
    return (
        marks.unionByName(asked, allowMissingColumns=True)
        .select("*", read.alias("read"))
        .where("turn = 1")
        .select(
            "filter",
            F.when(F.col("filter") == "zone", F.col("at").cast("string")).otherwise(year_month).alias("value"),
            "trips",
            (100 * (files - F.col("read")) / files).alias("skipped_pct"),
        )
        .orderBy("filter", "value")
    )
