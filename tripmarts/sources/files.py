"""Reading monthly delivery files: globs, several globs, drifting schemas, file sets.

Deliveries are named ``{prefix}_{YYYY}-{MM}.parquet`` (for example
``fhvhv_tripdata_2019-02.parquet``).  The period of a file comes from its name;
the period of a trip always comes from its own pickup time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmarts.operators.conform import stack

# Year and month inside a delivery file name.
FILE_PERIOD_PATTERN = r"_(\d{4})-(\d{2})\.parquet$"


def read_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Many monthly files as one table through one file-name pattern."""
    return spark.read.parquet(pattern)


def read_globs(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Several file-name patterns in one read; all must share one schema."""
    return spark.read.parquet(*patterns)


def monthly_pattern(root: str, prefix: str, year: int | str = "*", month: int | str = "*") -> str:
    y = f"{year:04d}" if isinstance(year, int) else year
    m = f"{month:02d}" if isinstance(month, int) else month
    return f"{root.rstrip('/')}/{prefix}_{y}-{m}.parquet"


def year_groups(root: str, prefix: str, years: Sequence[int]) -> list[list[str]]:
    """Default schema groups: one glob per delivery year."""
    return [[monthly_pattern(root, prefix, y)] for y in years]


def file_groups(spark: SparkSession, root: str, prefix: str) -> list[list[str]]:
    """The finest schema groups: one per delivered file (for feeds that drift within a year)."""
    return [[r.path] for r in list_deliveries(spark, root, prefix).select("path").orderBy("path").collect()]


def read_drift_safe(
    spark: SparkSession,
    groups: Sequence[Sequence[str]],
    conform_fn: Callable[[DataFrame], DataFrame],
    *,
    skip_empty: bool = True,
) -> DataFrame:
    """Read each same-schema group on its own, conform it, stack by name.

    A mixed read fails when a column is double in some files and bigint in
    others (a plain read, ``mergeSchema`` and a declared double schema all
    reject it), so each group is read alone and cast before the union.
    Groups whose patterns match no file are skipped; an error is raised only
    when no group has files.
    """
    parts = []
    for patterns in groups:
        present = [p for p in patterns if read_if_present(spark, p) is not None] if skip_empty else list(patterns)
        if present:
            parts.append(conform_fn(spark.read.parquet(*present)))
    if not parts:
        raise FileNotFoundError(f"no files match any of {list(groups)}")
    return stack(parts)


def _no_files(err: AnalysisException) -> bool:
    cls = err.getCondition() or ""
    return cls == "PATH_NOT_FOUND" or cls == "UNABLE_TO_INFER_SCHEMA"


def read_if_present(spark: SparkSession, pattern: str, **options: str) -> DataFrame | None:
    """Read a path pattern, or None when it matches no file."""
    try:
        return spark.read.options(**options).parquet(pattern)
    except AnalysisException as err:
        if _no_files(err):
            return None
        raise


def read_monthly_files(
    spark: SparkSession,
    root: str,
    prefix: str,
    years: Sequence[int],
    months: Sequence[int] = range(1, 13),
) -> DataFrame:
    """The delivered files of one feed for the given years and months.

    Months that were never delivered are skipped, not an error.  The read
    fails only when the feed has no file at all; a feed whose files all lie
    outside the selection gives no rows.  Adds ``file_year`` and
    ``file_month`` parsed from each row's file name.
    """
    years_alt = ",".join(f"{y:04d}" for y in years)
    months_alt = ",".join(f"{m:02d}" for m in months)
    name_filter = f"{prefix}_{{{years_alt}}}-{{{months_alt}}}.parquet"
    df = read_if_present(spark, root, pathGlobFilter=name_filter)
    if df is None:
        any_file = read_if_present(spark, root, pathGlobFilter=f"{prefix}_*.parquet")
        if any_file is None:
            raise FileNotFoundError(f"feed {prefix!r} has no file under {root}")
        df = any_file.filter(F.lit(False))
    name = F.col("_metadata.file_name")
    return df.withColumns(
        {
            "file_year": F.regexp_extract(name, FILE_PERIOD_PATTERN, 1).cast("int"),
            "file_month": F.regexp_extract(name, FILE_PERIOD_PATTERN, 2).cast("int"),
        }
    )


def rows_per_file(files: DataFrame) -> DataFrame:
    """``year, month, count`` per delivered file, from its name, sorted."""
    return (
        files.groupBy(F.col("file_year").alias("year"), F.col("file_month").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("year", "month")
    )


def list_deliveries(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Delivered files of one feed: ``path, file_name, file_year, file_month, modified, size``.

    A listing only: the ``binaryFile`` source is asked for file metadata, so
    no file content is read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"{prefix}_*.parquet")
        .load(root)
        .select("path", "modificationTime", "length")
    )
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return listing.select(
        "path",
        name.alias("file_name"),
        F.regexp_extract(name, FILE_PERIOD_PATTERN, 1).cast("int").alias("file_year"),
        F.regexp_extract(name, FILE_PERIOD_PATTERN, 2).cast("int").alias("file_month"),
        F.col("modificationTime").alias("modified"),
        F.col("length").alias("size"),
    )


def delivered_row_counts(spark: SparkSession, root: str, prefix: str, years: Sequence[int]) -> DataFrame:
    """``year, month, count`` for every delivered file of the given years, 0 for a file without rows."""
    counts = rows_per_file(read_monthly_files(spark, root, prefix, years))
    delivered = list_deliveries(spark, root, prefix).select(F.col("file_year").alias("year"), F.col("file_month").alias("month"))
    return (
        delivered.where(F.col("year").isin(list(years)))
        .join(counts, ["year", "month"], "left")
        .select("year", "month", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))
        .orderBy("year", "month")
    )


def delivery_years(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """The distinct delivery years of a feed, from file names (a short list)."""
    rows = list_deliveries(spark, root, prefix).select("file_year").distinct().collect()
    return sorted(r.file_year for r in rows if r.file_year is not None)
