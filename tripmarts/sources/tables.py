"""Raw tables as landed, and the zone dimension.

A raw root folder holds one Parquet table per landed feed vintage plus the zone
lookup: ``yellow_trips_old`` (2019 and 2020 deliveries, double
``passenger_count``), ``yellow_trips_new`` (2025 deliveries, bigint
``passenger_count`` and two extra fee columns), ``rideshare_trips`` and
``taxi_zones`` (all-text columns).  Every trip row names its delivery file in
``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.functions.casts import strict_cast

# Table names inside a raw root folder.
YELLOW_OLD = "yellow_trips_old"
YELLOW_NEW = "yellow_trips_new"
RIDESHARE = "rideshare_trips"
ZONES = "taxi_zones"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` by name; the schema is as stored."""
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """The landed inputs of one build, as lazily read DataFrames.

    Each table is opened (its schema read) only when first used, so a query
    that needs two tables never lists the other two.
    """

    def __init__(
        self,
        yellow_vintages: tuple[DataFrame, ...] | None = None,
        rideshare_vintages: tuple[DataFrame, ...] | None = None,
        zones: DataFrame | None = None,
        *,
        spark: SparkSession | None = None,
        root: str | None = None,
        names: dict[str, DataFrame] | None = None,
    ):
        self._spark, self._root = spark, root
        self._yellow, self._rideshare, self._zones = yellow_vintages, rideshare_vintages, zones
        self._names = names

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "RawTables":
        """The table layout: one Parquet table per feed vintage under ``root``."""
        return cls(spark=spark, root=root)

    @classmethod
    def from_deliveries(
        cls,
        spark: SparkSession,
        root: str,
        years: tuple[int, ...] | None = None,
        zones_csv: str | None = None,
    ) -> "RawTables":
        """The delivery layout: monthly files ``{feed}_tripdata_{YYYY}-{MM}.parquet`` plus the zone CSV.

        Each delivery year is read on its own (schemas drift between years), years of
        one schema make one vintage, and ``source_file`` is taken from the file name.  ``years`` defaults to
        every year delivered; years without files are skipped.
        """
        from tripmarts.sources.feeds import RIDESHARE as RIDESHARE_FEED
        from tripmarts.sources.feeds import YELLOW as YELLOW_FEED
        from tripmarts.sources.files import delivery_years, monthly_pattern, read_if_present

        names: dict[str, DataFrame] = {}

        def parts(prefix: str) -> tuple[DataFrame, ...]:
            found: list[DataFrame] = []
            for y in years if years is not None else delivery_years(spark, root, prefix):
                df = read_if_present(spark, monthly_pattern(root, prefix, y))
                if df is not None:
                    if "source_file" not in df.columns:
                        df = df.withColumn("source_file", F.col("_metadata.file_name"))
                    names[f"{prefix}_{y}"] = df
                    if found and sorted(found[-1].dtypes) == sorted(df.dtypes):
                        found[-1] = found[-1].unionByName(df)
                    else:
                        found.append(df)
            if not found:
                raise FileNotFoundError(f"no {prefix} deliveries under {root}")
            return tuple(found)

        yellow, rideshare = parts(YELLOW_FEED.file_prefix), parts(RIDESHARE_FEED.file_prefix)
        zones = read_zone_csv(spark, zones_csv or f"{root.rstrip('/')}/taxi_zone_lookup.csv")
        return cls(yellow, rideshare, zones, root=root, names=names)

    @property
    def root(self) -> str | None:
        """The folder that the tables were opened from, if any."""
        return self._root

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._root, name)

    @property
    def yellow_vintages(self) -> tuple[DataFrame, ...]:
        """The yellow feed, one DataFrame per schema vintage."""
        if self._yellow is None:
            self._yellow = (self._read(YELLOW_OLD), self._read(YELLOW_NEW))
        return self._yellow

    @property
    def rideshare_vintages(self) -> tuple[DataFrame, ...]:
        """The rideshare feed, one DataFrame per schema vintage."""
        if self._rideshare is None:
            self._rideshare = (self._read(RIDESHARE),)
        return self._rideshare

    @property
    def zones(self) -> DataFrame:
        """The all-text zone lookup."""
        if self._zones is None:
            self._zones = self._read(ZONES)
        return self._zones

    @property
    def trip_tables(self) -> dict[str, DataFrame]:
        """Each raw trip table under its own name, for per-table checks.

        In the table layout these are the three landed tables; in the
        delivery layout, one entry per feed and delivery year (for example
        ``yellow_tripdata_2019``).
        """
        if self._names is not None:
            return dict(self._names)
        return {
            YELLOW_OLD: self.yellow_vintages[0],
            YELLOW_NEW: self.yellow_vintages[1],
            RIDESHARE: self.rideshare_vintages[0],
        }


def zone_dimension(zones: DataFrame) -> DataFrame:
    """``location_id int, Borough string`` from the all-text zone lookup.

    The id cast is strict whatever the session's ANSI setting: a non-integer
    ``LocationID`` raises instead of silently becoming NULL.  ``Borough`` is kept exactly as stored (case,
    spaces, 'Unknown' and 'N/A' included).  Repeated ids stay repeated.
    """
    return zones.select(
        strict_cast(F.col("LocationID"), "int", "LocationID").alias("location_id"),
        F.col("Borough"),
    )


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV (header row, every field text).

    No schema inference: the fields stay strings until ``zone_dimension``
    casts the id.  An empty field reads as NULL.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')  # a quote inside a quoted field is doubled
        .csv(path)
    )
