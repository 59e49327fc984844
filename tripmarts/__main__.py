"""Run one job from the command line, e.g. under spark-submit.

    spark-submit --master yarn --py-files tripmarts.zip tripmarts/__main__.py full_build_audit /data/raw
    python -m tripmarts mode_shift_yoy /data/raw --show 50
    python -m tripmarts trips_by_zone /data/raw --out /data/exports/trips_by_zone
    python -m tripmarts full_build_audit /data/deliveries --deliveries --split-mb 32
    python -m tripmarts build_with_options /data/raw --years 2020 2025 --since "2020-03-01 00:00:00" --store /data/marts --split-mb 32
    python -m tripmarts refresh_delivery /data/deliveries --deliveries --month 2025-12
    python -m tripmarts long_trips /data/raw --min-miles 25
    python -m tripmarts table_profile /data/raw --table yellow_trips_new

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever spark-submit or the
environment sets.  ``--list`` prints the available jobs, and each run says where stored tables lie.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tripmarts import jobs
from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow
from tripmarts.sources.sinks import SplitSize, shared_work_root
from tripmarts.sources.tables import RawTables


def _runs_on_a_folder(fn) -> bool:
    """Jobs take a session and a root; everything else has a default."""
    parameters = list(inspect.signature(fn).parameters.values())
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "root"]


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and _runs_on_a_folder(fn)
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmarts", description="Run one tripmarts job over a raw folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("raw_root", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument(
        "--deliveries",
        action="store_true",
        help="raw_root holds monthly delivery files and taxi_zone_lookup.csv instead of the raw tables",
    )
    parser.add_argument("--split-mb", type=int, help="read splits of at most this many MB, for highly compressed input")
    options = parser.add_argument_group("job options", "each only for jobs that have it")
    options.add_argument("--table", help="raw table to profile")
    options.add_argument("--min-miles", type=float, help="distance above which a trip is long")
    options.add_argument("--files", type=int, help="number of files to write")
    options.add_argument("--year", type=int, help="stored year to read back")
    options.add_argument("--month", help="delivered month to add, such as 2025-12")
    options.add_argument("--store", help="folder for the built tables")
    options.add_argument("--years", type=int, nargs="+", help="study years")
    options.add_argument("--since", help="first pickup time of the study, such as 2019-02-01 00:00:00")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in found or not args.raw_root:
        parser.error(f"unknown job {args.job!r} or missing raw_root")
    names = ("table", "min_miles", "files", "year", "month", "store")
    given = {name: getattr(args, name) for name in names if getattr(args, name) is not None}
    if args.split_mb and "split_mb" in inspect.signature(found[args.job]).parameters:
        given["split_mb"], args.split_mb = args.split_mb, None  # the job says which reads it is for
    if args.years or args.since:
        given["window"] = StudyWindow(tuple(args.years or DEFAULT_WINDOW.years), args.since or DEFAULT_WINDOW.start)
    unknown = given.keys() - inspect.signature(found[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"tripmarts-{args.job}").getOrCreate()
    raw = RawTables.from_deliveries(spark, args.raw_root) if args.deliveries else args.raw_root
    with SplitSize(spark, args.split_mb and args.split_mb << 20):
        result = found[args.job](spark, raw, **given)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            print(f"{args.job}: written to {args.out}")
        else:
            result.show(args.show, truncate=False)
    print(f"stored tables lie under {shared_work_root(spark)}/tripmarts")
    return 0


if __name__ == "__main__":
    sys.exit(main())
