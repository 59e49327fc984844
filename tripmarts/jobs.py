"""Ready-to-run jobs over a folder of raw tables.

Each job takes a session and the raw root folder (holding ``yellow_trips_old``,
``yellow_trips_new``, ``rideshare_trips`` and ``taxi_zones`` as Parquet), or an
opened ``RawTables`` such as ``RawTables.from_deliveries(...)``, and
returns a DataFrame; jobs over study trips also take the study ``window``
(checkpoint years and cutoff), whose default is 2019, 2020 and 2025 from
2019-02-01.  Jobs that store tables keep them in one folder per table and raw root
(``place``), under the session's shared work root (``spark.checkpoint.dir``).  They replace any
earlier copy and return what they read back, so a rerun invalidates DataFrames returned earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow
from tripmarts.operators.conform import in_study_window, stack
from tripmarts.operators.conform import silver as conform_silver
from tripmarts.operators.relational import join_dimension
from tripmarts.plans import availability, cleaning, clustered, companies, comparisons, explore, findings, network, profiles, quality, refunds, samples, turning_points
from tripmarts.plans import marts as M
from tripmarts.plans import pipeline, refresh
from tripmarts.sources.feeds import RIDESHARE, YELLOW
from tripmarts.sources.sinks import fixed_location, fresh_location, publish, read_back, write_table
from tripmarts.sources.tables import RawTables, zone_dimension

# A rebalanced silver write aims at this many rows per file, and at some files however small it is.
ROWS_PER_FILE = 5_000_000
LEAST_FILES = 8
# Filters on a clustered table can only skip whole files, so it has more of them.
LEAST_CLUSTERED_FILES = 80
# Collapse and recovery without the baseline year: the study from March 2020.
SINCE_COLLAPSE = StudyWindow((2020, 2025), "2020-03-01 00:00:00")


def _raw(spark: SparkSession, root: str | RawTables) -> RawTables:
    """The raw inputs: a folder in the table layout, or already opened tables."""
    return root if isinstance(root, RawTables) else RawTables.load(spark, root)


def place(spark: SparkSession, root: str | RawTables, name: str) -> str:
    """Where the jobs store table ``name`` built from ``root``; tables opened elsewhere get a new folder."""
    source = root.root if isinstance(root, RawTables) else root.rstrip("/")
    return fixed_location(spark, name, source) if source else fresh_location(spark, name)


def _trips(
    raw: RawTables, cols: tuple[str, ...] = M.MART_COLUMNS, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    silver = {"yellow": pipeline.silver_yellow(raw, window), "rideshare": pipeline.silver_rideshare(raw, window)}
    return M.trips_with_mode(silver, cols)


def _zones(raw: RawTables) -> DataFrame:
    return zone_dimension(raw.zones)


def _yearly_shift(spark: SparkSession, root: str | RawTables, window: StudyWindow) -> DataFrame:
    return M.mode_shift_yoy(_trips(_raw(spark, root), ("pickup_datetime",), window), ordered=False)


def _hourly(spark: SparkSession, root: str | RawTables, window: StudyWindow) -> DataFrame:
    return M.trips_by_hour(_trips(_raw(spark, root), ("pickup_datetime",), window), ordered=False)


def _publish_mart(spark: SparkSession, root: str | RawTables, name: str, df: DataFrame) -> DataFrame:
    return publish(df, place(spark, root, name), M.KEYS[name])


# First look ---------------------------------------------------------------


def table_profile(spark: SparkSession, root: str | RawTables, table: str = "rideshare_trips") -> DataFrame:
    """Columns, types and row count of a raw table; prints five sample rows.

    Opened tables also know their deliveries by name, such as ``yellow_tripdata_2019``.  An unknown name is an error.
    """
    if isinstance(root, RawTables):
        known = root.trip_tables | {
            "yellow_trips_old": root.yellow_vintages[0],
            "yellow_trips_new": root.yellow_vintages[-1],
            "rideshare_trips": root.rideshare_vintages[0],
        }
        if table not in known:
            raise ValueError(f"no table {table!r}; there are {sorted(known)}")
        df = known[table]
    else:
        df = read_back(spark, f"{root.rstrip('/')}/{table}.parquet")
    explore.table_sample(df, 5).show(truncate=False)
    return explore.table_profile(df)


def trip_preview(spark: SparkSession, root: str | RawTables) -> DataFrame:
    """Ten raw yellow rows, four columns."""
    return explore.trip_preview(_raw(spark, root).yellow_vintages)


def long_trips(spark: SparkSession, root: str | RawTables, min_miles: float = 10.0) -> DataFrame:
    """Raw yellow trips over ``min_miles`` (ten by default): distance and total charge."""
    return explore.long_trips(_raw(spark, root).yellow_vintages, min_miles)


def raw_study_year_counts(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Raw yellow trips per study year, January 2019 included."""
    return explore.raw_study_year_counts(_raw(spark, root).yellow_vintages, window=window)


def raw_year_counts(spark: SparkSession, root: str | RawTables) -> DataFrame:
    """Raw yellow trips per pickup year, unfiltered."""
    return explore.raw_year_counts(_raw(spark, root).yellow_vintages)


def study_window(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Raw old-vintage yellow rows whose pickup is in the study window."""
    return in_study_window(_raw(spark, root).yellow_vintages[0], YELLOW.pickup_column, window)


# Silver -------------------------------------------------------------------


def silver_yellow(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Build silver yellow, write it, print its audit count, return the stored rows."""
    path = place(spark, root, "silver-yellow")
    df = pipeline.silver_yellow(_raw(spark, root), window)
    n = pipeline.build_table(df, path)
    print(f"silver yellow written: {n} rows")
    return read_back(spark, path, df.schema)


def silver_rideshare(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Build silver rideshare, write it, print its audit count, return the stored rows."""
    path = place(spark, root, "silver-rideshare")
    df = pipeline.silver_rideshare(_raw(spark, root), window)
    n = pipeline.build_table(df, path)
    print(f"silver rideshare written: {n} rows")
    return read_back(spark, path, df.schema)


def trips_with_mode(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """The tagged trip fact: pickup time, pickup zone, mode."""
    return _trips(_raw(spark, root), window=window)


def zone_enrich(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each study trip with its pickup borough."""
    raw = _raw(spark, root)
    return join_dimension(_trips(raw, window=window), _zones(raw), "pu_location_id", "location_id")


# Marts --------------------------------------------------------------------


def trips_by_year(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Yellow trips per study year; written, then served from storage."""
    raw = _raw(spark, root)
    return _publish_mart(spark, root, "trips_by_year", M.trips_by_year(pipeline.silver_yellow(raw, window), ordered=False))


def trips_by_period(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Monthly trips per mode; written, then served from storage."""
    trips = _trips(_raw(spark, root), window=window)
    return _publish_mart(spark, root, "trips_by_period", M.trips_by_period(trips, ordered=False))


def trips_by_hour(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Trips per hour of day and mode; written, then served from storage."""
    trips = _trips(_raw(spark, root), window=window)
    return _publish_mart(spark, root, "trips_by_hour", M.trips_by_hour(trips, ordered=False))


def trips_by_zone(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Pickups per borough and mode; written, then served from storage."""
    raw = _raw(spark, root)
    mart = M.trips_by_zone(_trips(raw, window=window), _zones(raw), ordered=False)
    return _publish_mart(spark, root, "trips_by_zone", mart)


def trip_subtotals(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Pickups by year, borough and mode with every subtotal; written, then served from storage."""
    raw = _raw(spark, root)
    return _publish_mart(spark, root, "trip_subtotals", M.trip_subtotals(_trips(raw, window=window), _zones(raw)))


def mode_share(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each mode's share of its year's trips."""
    return M.mode_share(_trips(_raw(spark, root), window=window))


def mode_shift_yoy(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Yearly trips, share and change per mode; written, then served from storage."""
    trips = _trips(_raw(spark, root), window=window)
    return _publish_mart(spark, root, "mode_shift_yoy", M.mode_shift_yoy(trips, ordered=False))


def hourly_zone_counts(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """The shared pre-aggregate per year, month, hour, pickup zone and mode."""
    return M.hourly_zone_counts(_trips(_raw(spark, root), window=window)).orderBy(*M.KEYS["hourly_zone_counts"])


def marts_single_scan(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """The four cross-mode marts from one pass over silver, stacked."""
    raw = _raw(spark, root)
    return M.marts_single_scan(_trips(raw, window=window), _zones(raw))


def mart_readback(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """The stored monthly mart's first 20 rows in key order, read from storage."""
    path = place(spark, root, "trips_by_period")
    mart = M.trips_by_period(_trips(_raw(spark, root), window=window), ordered=False)
    write_table(mart, path)
    return read_back(spark, path, mart.schema).orderBy(*M.KEYS["trips_by_period"]).limit(20)


# Findings -----------------------------------------------------------------


def monthly_average(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Trips per calendar month of the window, per year and mode."""
    return findings.monthly_average(_yearly_shift(spark, root, window), window)


def recovery_vs_baseline(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Monthly averages as a percent of the mode's 2019 baseline."""
    return findings.recovery_vs_baseline(_yearly_shift(spark, root, window), window)


def share_vs_baseline(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Share change in points against the mode's 2019 share."""
    return findings.share_vs_baseline(_yearly_shift(spark, root, window), window)


def borough_concentration(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Each borough's share of a mode's matched pickups."""
    raw = _raw(spark, root)
    return findings.borough_concentration(M.trips_by_zone(_trips(raw, window=window), _zones(raw), ordered=False))


def borough_mode_share(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each mode's share of a borough's matched pickups."""
    raw = _raw(spark, root)
    return findings.borough_mode_share(M.trips_by_zone(_trips(raw, window=window), _zones(raw), ordered=False))


def peak_trough_hours(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Busiest and quietest hour per mode."""
    return findings.peak_trough_hours(_hourly(spark, root, window))


def hourly_dominance(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Rideshare trips per yellow trip, by hour."""
    return findings.hourly_dominance(_hourly(spark, root, window))


def borough_recovery(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per borough and mode, latest-year monthly pickups against the baseline year."""
    raw = _raw(spark, root)
    return findings.borough_recovery(_trips(raw, window=window), _zones(raw), window)


def busiest_pickup_zones(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """The ten busiest pickup zones per mode and study year, with their share."""
    return profiles.busiest_pickup_zones(_trips(_raw(spark, root), window=window))


def weekday_hour_profile(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Study trips per weekday, hour and mode."""
    return profiles.weekday_hour_profile(_trips(_raw(spark, root), ("pickup_datetime",), window))


def monthly_recovery_curve(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Each month's trips as a percent of the same month in the baseline year."""
    by_period = M.trips_by_period(_trips(_raw(spark, root), ("pickup_datetime",), window), ordered=False)
    return profiles.monthly_recovery_curve(by_period, window)


def fare_per_mile_by_mode(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Fares per mile per mode and year, over priced trips."""
    trips = _trips(_raw(spark, root), ("pickup_datetime", "trip_distance", "fare_amount"), window)
    return profiles.fare_per_mile_by_mode(trips)


def trip_duration_by_mode(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Median and 90th-percentile trip minutes per mode and year."""
    return profiles.trip_duration_by_mode(_trips(_raw(spark, root), ("pickup_datetime", "dropoff_datetime"), window))


def borough_flows(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Study trips per pickup borough, dropoff borough and mode."""
    raw = _raw(spark, root)
    trips = _trips(raw, ("pickup_datetime", "pu_location_id", "do_location_id"), window)
    return profiles.borough_flows(trips, _zones(raw))


def yellow_payment_mix(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Each payment type's share of a study year's yellow trips."""
    return profiles.yellow_payment_mix(pipeline.silver_yellow(_raw(spark, root), window))


def late_deliveries_by_month(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Study trips per pickup month and mode, and how many arrived in a later month's file."""
    raw = _raw(spark, root)
    silver = {
        "yellow": conform_silver(list(raw.yellow_vintages), YELLOW, window, keep=("source_file",)),
        "rideshare": conform_silver(list(raw.rideshare_vintages), RIDESHARE, window, keep=("source_file",)),
    }
    return profiles.late_deliveries_by_month(M.trips_with_mode(silver, ("pickup_datetime", "source_file")))


def tip_rate_by_mode(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Tips as a percent of fares per mode and study year."""
    return comparisons.tip_rate_by_mode(_trips(_raw(spark, root), ("pickup_datetime", "fare_amount", "tip_amount"), window))


def airport_pickup_share(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Each mode's share of a study year's airport pickups."""
    raw = _raw(spark, root)
    return comparisons.airport_pickup_share(_trips(raw, window=window), raw.zones)


def same_route_fare_gap(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """What yellow trips would have cost by rideshare on the same routes, per study year."""
    cols = ("pickup_datetime", "pu_location_id", "do_location_id", "fare_amount")
    return comparisons.same_route_fare_gap(_trips(_raw(spark, root), cols, window))


def peak_trips_in_progress(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """The most trips that each mode had under way at one moment of each study year."""
    return comparisons.peak_trips_in_progress(_trips(_raw(spark, root), ("pickup_datetime", "dropoff_datetime"), window))


def shape_change(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """How differently trips are spread over hours, weekdays and zones than in the baseline year."""
    return comparisons.shape_change(_trips(_raw(spark, root), window=window), window)


def nearest_rideshare_offer(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Each yellow trip with the rideshare trip on its route that is closest in time."""
    raw = _raw(spark, root)
    return availability.nearest_offer(pipeline.silver_yellow(raw, window), pipeline.silver_rideshare(raw, window))


def idle_stretches(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """The longest time that each zone went without a pickup, per mode and study year."""
    raw = _raw(spark, root)
    return availability.idle_stretches(_trips(raw, window=window), _zones(raw), window)


def distinct_routes_by_period(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Different routes per mode and month, quarter and year, from stored monthly summaries."""
    path = place(spark, root, "route-summaries")
    trips = _trips(_raw(spark, root), ("pickup_datetime", "pu_location_id", "do_location_id"), window)
    write_table(network.route_summaries(trips), path)
    return network.distinct_routes(read_back(spark, path))


def collapse_date_by_zone(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW, year: int = turning_points.COLLAPSE_YEAR
) -> DataFrame:
    """The day of ``year`` on which each zone's trips broke down, per mode."""
    return turning_points.collapse_dates(_trips(_raw(spark, root), window=window), year)


def zone_importance(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Zones ranked by how strongly the flow of trips leads to them, per mode and study year."""
    return network.zone_importance(_trips(_raw(spark, root), ("pickup_datetime", "pu_location_id", "do_location_id"), window))


def recovery_intervals(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW, seed: int = turning_points.SEED
) -> DataFrame:
    """Each mode's recovery against the baseline year, with bounds for the luck of single days."""
    return turning_points.recovery_intervals(_trips(_raw(spark, root), ("pickup_datetime",), window), window, seed=seed)


def share_change_causes(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Rideshare's gain in share, split into zones that grew or shrank and riders who switched."""
    return turning_points.share_change_causes(_trips(_raw(spark, root), window=window), window)


def licensee_scorecard(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each rideshare company's trips, driver pay and rider wait per study year."""
    needed = ("pickup_datetime", "request_datetime", "hvfhs_license_num", "driver_pay", "base_passenger_fare")
    rides = stack([df.select(*needed) for df in _raw(spark, root).rideshare_vintages])
    return companies.licensee_scorecard(in_study_window(rides, "pickup_datetime", window))


# Quality ------------------------------------------------------------------


def vintage_schema_diff(spark: SparkSession, root: str | RawTables) -> DataFrame:
    """Columns whose type differs between the first and the last yellow vintage, or that one lacks."""
    vintages = _raw(spark, root).yellow_vintages
    return quality.vintage_schema_diff(spark, vintages[0], vintages[-1])


def duplicate_trip_groups(spark: SparkSession, root: str | RawTables) -> DataFrame:
    """Exact repeats per trip table and copy count."""
    return quality.duplicate_trip_groups(_raw(spark, root).trip_tables)


def zone_lookup_check(spark: SparkSession, root: str | RawTables) -> DataFrame:
    """Zone lookup rows with repeated ids, missing boroughs or untrimmed text."""
    return quality.zone_lookup_check(_raw(spark, root).zones)


def raw_quality_report(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Raw rows failing each data-quality check, per feed."""
    raw = _raw(spark, root)
    feeds = {
        "yellow": (YELLOW, list(raw.yellow_vintages)),
        "rideshare": (RIDESHARE, list(raw.rideshare_vintages)),
    }
    return quality.raw_quality_report(feeds, _zones(raw), window)


def misfiled_trips(spark: SparkSession, root: str | RawTables) -> DataFrame:
    """Rows per delivered file whose pickup lies outside the file's month."""
    raw = _raw(spark, root)
    files = {
        "yellow": [(df, YELLOW.pickup_column) for df in raw.yellow_vintages],
        "rideshare": [(df, RIDESHARE.pickup_column) for df in raw.rideshare_vintages],
    }
    return quality.misfiled_trips(files)


def unmatched_locations(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Study trips per mode and zone id that the borough mart cannot place."""
    raw = _raw(spark, root)
    return quality.unmatched_locations(_trips(raw, window=window), _zones(raw))


def mart_consistency_check(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build and store all tables, then check the stored marts against the stored silver."""
    raw = _raw(spark, root)
    report = pipeline.full_build(spark, raw, place(spark, root, "build"), window)
    return stored_marts_check(spark, report.root, _zones(raw))


def stored_marts_check(spark: SparkSession, build: str, zones: DataFrame) -> DataFrame:
    """Do the marts stored under ``build`` add up to the silver tables stored there?"""
    tables = {t: read_back(spark, pipeline.table_location(build, t)) for t in pipeline.BUILD_ORDER}
    trips = M.trips_with_mode({"yellow": tables.pop("yellow"), "rideshare": tables.pop("fhvhv")})
    return quality.mart_consistency_check(trips, zones, tables)


def refund_matches(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each yellow refund, and whether it cancels a trip of its own."""
    return refunds.match_refunds(pipeline.silver_yellow(_raw(spark, root), window))


# Build and layout ---------------------------------------------------------


def full_build_audit(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Run the whole build; one row per written table with its read-back row count.

    Elapsed seconds per table are printed beside the rows.
    """
    report = pipeline.full_build(spark, _raw(spark, root), place(spark, root, "build"), window)
    for table in pipeline.BUILD_ORDER:
        print(f"{table}: {report.row_counts[table]} rows, {report.seconds[table]:.2f} s")
    return report.as_frame(spark)


def build_with_options(
    spark: SparkSession,
    root: str | RawTables,
    window: StudyWindow = SINCE_COLLAPSE,
    store: str | None = None,
    split_mb: int = pipeline.RIDESHARE_SPLIT_BYTES >> 20,
) -> DataFrame:
    """Run the whole build for chosen study years, folder and read size; rows and trips per table.

    The tables go to the folder ``store``.  Rideshare files are read in pieces of at most ``split_mb`` MB.
    """
    where = store or place(spark, root, "chosen-build")
    report = pipeline.full_build(spark, _raw(spark, root), where, window, rideshare_split_bytes=split_mb << 20)
    print(f"the tables lie in {where}")
    return report.with_trips(spark)


def findings_on_clean_trips(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Build silver and marts without bad rows; compare shares and recovery with those over all rows.

    The rows left out are stored with their reason, beside the clean build.
    """
    raw = _raw(spark, root)
    judged = {}
    for spec, parts in ((YELLOW, raw.yellow_vintages), (RIDESHARE, raw.rideshare_vintages)):
        path = place(spark, root, f"judged-{spec.mode}")
        write_table(cleaning.judged_rows(list(parts), spec, window), path, partition_by=("reason",))
        judged[spec.mode] = read_back(spark, path)
    clean = {mode: df.where("reason is null").drop("reason") for mode, df in judged.items()}
    where = place(spark, root, "clean-build")
    pipeline.build_from_silver(clean["yellow"], clean["rideshare"], _zones(raw), where)
    print(f"the clean tables lie in {where}, the rows left out in {place(spark, root, 'judged-yellow')} and {place(spark, root, 'judged-rideshare')}")
    yearly = M.yearly_counts(M.trips_with_mode(judged, ("pickup_datetime",)))
    stored = read_back(spark, pipeline.table_location(where, "mode_shift_yoy")).select("year", "mode", F.col("trips").alias("count"))
    return cleaning.compared_findings(yearly, stored, window)


def notebook_sample(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW, seed: int = samples.SEED
) -> DataFrame:
    """Store one in a hundred study trips of each month and mode, with weights that restore totals."""
    cols = ("pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id", "trip_distance", "fare_amount", "tip_amount")
    path = place(spark, root, "notebook-sample")
    sample = samples.stratified_sample(_trips(_raw(spark, root), cols, window), seed=seed)
    write_table(sample, path)
    return read_back(spark, path, sample.schema)


def store_deliveries(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW, store: str | None = None
) -> DataFrame:
    """Build silver and marts by delivery file, ready for monthly refreshes; return the monthly mart."""
    where = store or place(spark, root, "kept-build")
    refresh.store_by_file(spark, _raw(spark, root), where, window)
    print(f"the tables lie in {where}")
    return read_back(spark, pipeline.table_location(where, "trips_by_period")).orderBy(*M.KEYS["trips_by_period"])


def refresh_delivery(
    spark: SparkSession,
    root: str | RawTables,
    month: str = "2025-12",
    window: StudyWindow = DEFAULT_WINDOW,
    store: str | None = None,
) -> DataFrame:
    """Add one delivered month to what ``store_deliveries`` keeps; return the monthly counts that changed."""
    raw = _raw(spark, root)
    new = F.col("source_file").endswith(f"_{month}.parquet")
    delivered = RawTables(
        tuple(df.where(new) for df in raw.yellow_vintages), tuple(df.where(new) for df in raw.rideshare_vintages), raw.zones
    )
    return refresh.refresh(spark, delivered, store or place(spark, root, "kept-build"), window)


def sink_roundtrip(spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW) -> DataFrame:
    """Silver yellow written twice to one place; the read-back holds it once."""
    path = place(spark, root, "silver-yellow-twice")
    df = pipeline.silver_yellow(_raw(spark, root), window)
    write_table(df, path)
    write_table(df, path)
    return read_back(spark, path, df.schema)


def sink_partitioned(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW, year: int = 2020
) -> DataFrame:
    """Silver yellow stored by pickup year; only one year's partition (2020 by default) is read back."""
    path = place(spark, root, "silver-yellow-by-year")
    df = pipeline.silver_yellow(_raw(spark, root), window)
    write_table(df.withColumn("pickup_year", F.year("pickup_datetime")), path, partition_by=("pickup_year",))
    stored = read_back(spark, path)
    return stored.filter(F.col("pickup_year") == year).withColumn("pickup_year", F.col("pickup_year").cast("int"))


def sink_rebalanced(
    spark: SparkSession, root: str | RawTables, files: int | None = None, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Silver rideshare written as ``files`` files of about equal row counts, read back.

    By default the number of files follows the number of rows.
    """
    path = place(spark, root, "silver-rideshare-rebalanced")
    df = pipeline.silver_rideshare(_raw(spark, root), window)
    write_table(df, path, files=files or max(LEAST_FILES, -(-df.count() // ROWS_PER_FILE)))
    return read_back(spark, path, df.schema)


def silver_clustered(
    spark: SparkSession, root: str | RawTables, window: StudyWindow = DEFAULT_WINDOW, files: int | None = None
) -> DataFrame:
    """Store silver rideshare by zone and time at once; report how many files each filter skips.

    By default the number of files follows the number of rows.
    """
    path = place(spark, root, "silver-rideshare-clustered")
    df = pipeline.silver_rideshare(_raw(spark, root), window)
    write_table(clustered.clustered(df, files or max(LEAST_CLUSTERED_FILES, -(-df.count() // ROWS_PER_FILE))), path)
    print(f"the table lies in {path}")
    return clustered.skipped_files(read_back(spark, path, df.schema))
