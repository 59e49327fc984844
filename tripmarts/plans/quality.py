"""Data-quality reports on raw feeds, the zone lookup and the built marts.

The heavy parts are exact duplicate detection, which must group whole rows
(one shuffle of the table; partial aggregation merges copies that sit
together before they leave a task), and matching pickup zones, which is done
on per-zone aggregates rather than on every trip.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow, pickup_month, pickup_year
from tripmarts.operators.relational import count_by, join_dimension
from tripmarts.sources.feeds import FeedSpec
from tripmarts.sources.files import FILE_PERIOD_PATTERN
from tripmarts.sources.sinks import materialize

# Order of the raw checks in the report.
RAW_CHECKS = (
    "null_pickup",
    "outside_study_years",
    "before_cutoff",
    "dropoff_before_pickup",
    "negative_fare",
    "unmatched_pickup_zone",
    "repeated_row",
)


def vintage_schema_diff(spark: SparkSession, old: DataFrame, new: DataFrame) -> DataFrame:
    """``column, old_type, new_type`` for columns whose type differs or that one side lacks."""
    old_types = {f.name: f.dataType.simpleString() for f in old.schema.fields}
    new_types = {f.name: f.dataType.simpleString() for f in new.schema.fields}
    names = list(old_types) + [n for n in new_types if n not in old_types]
    rows = [
        (n, old_types.get(n), new_types.get(n))
        for n in names
        if old_types.get(n) != new_types.get(n)
    ]
    schema = "column string, old_type string, new_type string"
    return spark.createDataFrame(rows, schema).orderBy("column")


def _copies(df: DataFrame) -> DataFrame:
    """Each distinct whole row with its number of copies (NULL equals NULL)."""
    return df.groupBy(*[F.col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))


def duplicate_trip_groups(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table, copies, distinct_rows``: how many rows repeat exactly k times, k >= 2."""
    out = None
    for name, df in tables.items():
        rep = _copies(df).filter(F.col("__copies") >= 2)
        part = count_by(rep, F.col("__copies").cast("bigint").alias("copies"), name="distinct_rows").select(
            F.lit(name).alias("table"), "copies", "distinct_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table", "copies")


def _raw_check_sums(df: DataFrame, spec: FeedSpec, window: StudyWindow) -> DataFrame:
    """Per raw pickup zone id: row counts failing each row-level check, plus distinct rows."""
    g = _copies(df)
    n = F.col("__copies")
    p, d, fare = F.col(spec.pickup_column), F.col(spec.dropoff_column), F.col(spec.fare_column)

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0))

    checks = {
        "null_pickup": p.isNull(),
        "outside_study_years": ~pickup_year(p).isin(*window.years),
        "before_cutoff": window.cutoff_shortfall(p),
        "dropoff_before_pickup": d < p,
        "negative_fare": fare < 0,
    }
    aggs = [weighted(c).alias(k) for k, c in checks.items()]
    aggs += [F.sum(n).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")]
    return g.groupBy(F.col("PULocationID").alias("zone_id")).agg(*aggs)


def raw_quality_report(
    feeds: Mapping[str, tuple[FeedSpec, list[DataFrame]]],
    zones: DataFrame,
    window: StudyWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """``feed, check, rows``: raw rows failing each check, per feed, zero counts kept.

    ``feeds`` maps a feed label to its spec and raw tables.  Each table is
    grouped by whole row once; every check is then a weighted sum over the
    distinct rows, rolled up per pickup zone id so the zone match joins only
    that small aggregate.  Repeated rows are rows minus distinct rows, per
    table.
    """
    zone_ids = zones.select(F.col("location_id").cast("bigint").alias("zone_key")).distinct()
    stacked = None
    for label, (spec, tables) in feeds.items():
        for df in tables:
            sums = _raw_check_sums(df, spec, window)
            matched = join_dimension(
                sums, zone_ids.withColumn("matched", F.lit(True)), "zone_id", "zone_key", how="left"
            )
            part = matched.select(
                F.lit(label).alias("feed"),
                *[F.col(k) for k in RAW_CHECKS[:5]],
                F.when(F.col("matched").isNull(), F.col("rows")).otherwise(0).alias("unmatched_pickup_zone"),
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_row"),
            )
            stacked = part if stacked is None else stacked.unionByName(part)
    per_feed = stacked.groupBy("feed").agg(*[F.sum(k).cast("bigint").alias(k) for k in RAW_CHECKS])
    long = per_feed.unpivot("feed", list(RAW_CHECKS), "check", "rows")
    # Feeds with no rows at all still report every check as zero.
    grid = (
        zones.sparkSession.createDataFrame([(f, c) for f in feeds for c in RAW_CHECKS], "feed string, check string")
    )
    full = grid.join(long, ["feed", "check"], "left")
    return full.select("feed", "check", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")).orderBy(
        "feed", "check"
    )


def misfiled_trips(files: Mapping[str, list[tuple[DataFrame, str]]]) -> DataFrame:
    """``source_file, feed, rows, outside_month`` per delivered file.

    ``files`` maps a feed label to (raw table, pickup column) pairs.  A row is
    misfiled when its pickup's year and month differ from the file name's;
    NULL pickups count in ``rows`` only.  Rows are first counted per file and
    pickup month (a partial aggregate), so the file name is parsed once per
    group rather than once per row.
    """
    parts = []
    for label, tables in files.items():
        for df, ts in tables:
            parts.append(
                df.select(
                    "source_file",
                    F.lit(label).alias("feed"),
                    pickup_year(ts).alias("py"),
                    pickup_month(ts).alias("pm"),
                )
            )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_month = count_by(rows, "source_file", "feed", "py", "pm", name="n")
    fy = F.regexp_extract("source_file", FILE_PERIOD_PATTERN, 1).cast("int")
    fm = F.regexp_extract("source_file", FILE_PERIOD_PATTERN, 2).cast("int")
    outside = F.col("py").isNotNull() & ((F.col("py") != fy) | (F.col("pm") != fm))
    return (
        per_month.groupBy("source_file", "feed")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.sum(F.when(outside, F.col("n")).otherwise(0)).cast("bigint").alias("outside_month"),
        )
        .orderBy("source_file")
    )


def unmatched_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``mode, pu_location_id, count`` for study trips whose pickup zone has no lookup row.

    Counted per (mode, zone id) first; the anti join then runs on that
    aggregate.  NULL ids never match, so they form their own group.
    """
    per_zone = count_by(trips, "mode", "pu_location_id")
    ids = zones.select("location_id").distinct()
    return join_dimension(per_zone, ids, "pu_location_id", "location_id", how="left_anti").orderBy(
        "mode", "pu_location_id"
    )


def mart_consistency_check(trips: DataFrame, zones: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """``check, expected, actual, ok``: do the marts add up to the silver trips they came from?

    Expected totals come from one count of the trip fact per (zone, mode):
    silver yellow rows, all study trips, and trip and zone-row pairs (each
    zone's trips times its number of lookup rows).  Actual totals are sums
    over each mart.  All totals are stacked and compared in one small
    aggregate.
    """
    per_zone = materialize(count_by(trips, "pu_location_id", "mode"))
    zone_rows = count_by(zones, "location_id", name="listings")
    pairs = join_dimension(per_zone, zone_rows, "pu_location_id", "location_id")
    yellow = per_zone.filter(F.col("mode") == "yellow").agg(F.sum("count").alias("n"))
    study = per_zone.agg(F.sum("count").alias("n"))
    totals = [
        ("trips_by_year_total", "expected", yellow),
        ("trips_by_year_total", "actual", marts["trips_by_year"].agg(F.sum("count").alias("n"))),
        ("trips_by_zone_total", "expected", pairs.agg(F.sum(F.col("count") * F.col("listings")).alias("n"))),
        ("trips_by_zone_total", "actual", marts["trips_by_zone"].agg(F.sum("count").alias("n"))),
    ]
    for name, col in (("trips_by_period", "count"), ("trips_by_hour", "count"), ("mode_shift_yoy", "trips")):
        totals.append((f"{name}_total", "expected", study))
        totals.append((f"{name}_total", "actual", marts[name].agg(F.sum(col).alias("n"))))
    stacked = None
    for check, side, df in totals:
        part = df.select(F.lit(check).alias("check"), F.lit(side).alias("side"), F.col("n").cast("bigint").alias("n"))
        stacked = part if stacked is None else stacked.unionByName(part)
    side = F.col("side")
    out = stacked.groupBy("check").agg(
        F.coalesce(F.sum(F.when(side == "expected", F.col("n"))), F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce(F.sum(F.when(side == "actual", F.col("n"))), F.lit(0)).cast("bigint").alias("actual"),
    )
    return out.withColumn("ok", F.col("expected") == F.col("actual")).orderBy("check")


def zone_lookup_check(zones: DataFrame) -> DataFrame:
    """One row per zone lookup row and issue: repeated_id, missing_borough, untrimmed_text.

    Rows are kept with their four text columns unchanged; a row with several
    issues appears once per issue.  Repeated ids are found with a grouped
    count joined back (broadcast behind a size check).
    """
    repeated = count_by(zones, F.col("LocationID").alias("repeated_key"), name="listings").filter(
        F.col("listings") > 1
    )
    flagged = join_dimension(zones, repeated, "LocationID", "repeated_key", how="left")
    b, z = F.col("Borough"), F.col("Zone")

    def untrimmed(c: Column) -> Column:
        return F.coalesce(c.startswith(" ") | c.endswith(" "), F.lit(False))

    issues = F.filter(
        F.array(
            F.when(F.col("listings").isNotNull(), F.lit("repeated_id")),
            F.when(b.isNull() | (b == ""), F.lit("missing_borough")),
            F.when(untrimmed(b) | untrimmed(z), F.lit("untrimmed_text")),
        ),
        lambda i: i.isNotNull(),
    )
    return flagged.select(
        "LocationID", "Borough", "Zone", "service_zone", F.explode(issues).alias("issue")
    ).orderBy("LocationID", "issue")

