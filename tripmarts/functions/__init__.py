"""Column-level building blocks: the study window, calendar parts, ratios."""

from tripmarts.functions.calendar import (
    DEFAULT_WINDOW,
    STUDY_START,
    STUDY_YEARS,
    StudyWindow,
    ntz_literal,
    pickup_hour,
    pickup_month,
    pickup_year,
    wall_clock_seconds,
)
from tripmarts.functions.casts import strict_cast
from tripmarts.functions.ratios import difference, percent, ratio

__all__ = [
    "DEFAULT_WINDOW",
    "STUDY_START",
    "STUDY_YEARS",
    "StudyWindow",
    "difference",
    "ntz_literal",
    "percent",
    "pickup_hour",
    "pickup_month",
    "pickup_year",
    "ratio",
    "strict_cast",
    "wall_clock_seconds",
]
