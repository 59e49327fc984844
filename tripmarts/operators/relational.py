"""Relational operators the marts are composed of.

All are plain DataFrame-to-DataFrame functions made of Spark built-ins, so
Catalyst sees the whole plan: projections prune scans, filters push down, and
grouped counts run as partial (map-side) plus final hash aggregates, which
also absorbs hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmarts.functions.ratios import difference, percent

# A dimension is broadcast only when it has at most this many rows; larger ones
# take a shuffled join chosen by the optimizer.
BROADCAST_ROW_LIMIT = 1_000_000


def tag_union(frames: Mapping[str, DataFrame], cols: tuple[str, ...], label: str = "mode") -> DataFrame:
    """Project each frame to ``cols``, add a constant label, stack by name.

    Asking for a column that one frame lacks is an error (the analyzer raises),
    never a NULL-filled column.
    """
    parts = [
        df.select(*cols).withColumn(label, F.lit(value))
        for value, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_by(df: DataFrame, *keys: Column | str, name: str = "count") -> DataFrame:
    """Rows per group, as a bigint ``count`` column (or ``name``)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, value: str, *keys: Column | str, name: str | None = None) -> DataFrame:
    """Roll a count column up to coarser keys; the sum stays bigint."""
    return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(name or value))


def row_limit_holds(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Each read task passes on at most ``max_rows + 1`` rows, so the check
    never gathers the frame.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Equi-join a fact to a dimension on ``fact_key = dim_key``.

    The dimension is broadcast, so the fact side never shuffles, but only
    after its row count is proven to be under ``max_broadcast_rows``;
    otherwise the join is left to the optimizer (sort-merge, with AQE skew
    handling).  NULL keys never match.  A key listed twice in the dimension
    yields two rows per fact row, as in any inner join.  The dimension key
    column is dropped from the output.
    """
    side = F.broadcast(dim) if row_limit_holds(dim, max_broadcast_rows) else dim
    joined = fact.join(side, fact[fact_key] == side[dim_key], how)
    return joined.drop(side[dim_key]) if dim_key != fact_key else joined


def with_share(
    df: DataFrame, value: str, by: list[str], name: str = "pct"
) -> DataFrame:
    """Add ``name`` = value as a percent of its partition total, 1 decimal.

    The frame is an aggregate, so the window's partitions are tiny.
    """
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.withColumn(name, percent(F.col(value), total))


def with_change(
    df: DataFrame, value: str, by: list[str], order: str, name: str
) -> DataFrame:
    """Add ``name`` = value minus the previous row's value in its partition.

    "Previous" is the previous row in ``order``, not ``order - 1``: a
    missing year is skipped, never zero-filled.  NULL on a partition's first
    row.
    """
    prev = F.lag(value).over(Window.partitionBy(*by).orderBy(order))
    return df.withColumn(name, difference(F.col(value), prev))


def with_baseline_change(
    df: DataFrame, value: str, by: list[str], order: str, base, name: str
) -> DataFrame:
    """Add ``name`` = value minus the value on the baseline row of its partition.

    NULL when the partition has no baseline row.
    """
    w = Window.partitionBy(*by)
    base_value = F.max(F.when(F.col(order) == F.lit(base), F.col(value))).over(w)
    return df.withColumn(name, difference(F.col(value), base_value))
