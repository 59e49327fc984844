"""Conforming raw feeds to the silver schema, and the study-window filter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmarts.functions.calendar import DEFAULT_WINDOW, StudyWindow
from tripmarts.functions.casts import strict_cast
from tripmarts.sources.feeds import FeedSpec


def conform(df: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast and rename the mapped raw columns to silver; drop the rest.

    Columns are matched by name, so column order in a file does not matter.
    Casts are strict whatever the session's ANSI setting: an id outside
    ``int`` range raises rather than turning into NULL.  ``keep`` names raw
    columns to carry along unchanged, such as a provenance column.
    """
    cols = [strict_cast(F.col(c.source), c.dtype, c.source).alias(c.target) for c in spec.columns]
    cols += [F.col(k) for k in keep]
    return df.select(*cols)


def stack(frames: list[DataFrame]) -> DataFrame:
    """Union all by column name; duplicates kept, column sets must match."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def in_study_window(
    df: DataFrame, ts: str = "pickup_datetime", window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Keep rows whose wall-clock ``ts`` is in the study window; NULL fails."""
    return df.filter(window.contains(ts))


def silver(
    raw_parts: list[DataFrame],
    spec: FeedSpec,
    window: StudyWindow = DEFAULT_WINDOW,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Silver rows of one feed from its same-schema raw parts.

    Each part (one schema vintage) is conformed on its own, then the parts are
    stacked by name, so drifting raw types never meet in a single read.  The
    window is applied last; Catalyst pushes it into each part's scan.
    """
    conformed = [conform(p, spec, keep) for p in raw_parts]
    return in_study_window(stack(conformed), "pickup_datetime", window)
