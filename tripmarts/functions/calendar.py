"""The study window and calendar parts of wall-clock pickup times.

The study compares a few checkpoint years that need not be contiguous, starting
at a cutoff instant inside the first year (the rideshare feed begins in
February 2019, so yellow is aligned to it).  Membership is "calendar year in the
list AND at or after the cutoff".

The predicate is emitted as a disjunction of half-open timestamp ranges rather
than ``year(ts) IN (...)``: Parquet can prune row groups on plain range
comparisons, while ``year(ts)`` hides the column from the pushed filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Checkpoint years of the study: baseline, collapse and recovery.
STUDY_YEARS = (2019, 2020, 2025)
# First instant of the study: the rideshare feed begins in February 2019.
STUDY_START = "2019-02-01 00:00:00"


def ntz_literal(text: str) -> Column:
    """A wall-clock timestamp literal, independent of any session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def _parse(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _fmt(moment: dt.datetime) -> str:
    return moment.strftime("%Y-%m-%d %H:%M:%S.%f")


@dataclass(frozen=True)
class StudyWindow:
    """Checkpoint years plus an inclusive cutoff instant (wall-clock).

    ``start=None`` means whole calendar years with no cutoff.
    """

    years: tuple[int, ...] = STUDY_YEARS
    start: str | None = STUDY_START

    def ranges(self) -> list[tuple[dt.datetime, dt.datetime]]:
        """Half-open ``[lo, hi)`` wall-clock ranges covering the window.

        Contiguous years merge into one range; the cutoff clips the first.
        Years entirely before the cutoff disappear.
        """
        cutoff = _parse(self.start) if self.start else None
        out: list[tuple[dt.datetime, dt.datetime]] = []
        for y in sorted(set(self.years)):
            lo, hi = dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)
            if cutoff is not None:
                lo = max(lo, cutoff)
            if lo >= hi:
                continue
            if out and out[-1][1] == lo:
                out[-1] = (out[-1][0], hi)
            else:
                out.append((lo, hi))
        return out

    def contains(self, ts: Column | str) -> Column:
        """Boolean column: the timestamp lies in the window (NULL fails)."""
        c = F.col(ts) if isinstance(ts, str) else ts
        parts = [
            (c >= ntz_literal(_fmt(lo))) & (c < ntz_literal(_fmt(hi)))
            for lo, hi in self.ranges()
        ]
        if not parts:
            return F.lit(False)
        cond = parts[0]
        for p in parts[1:]:
            cond = cond | p
        return cond

    def months_per_year(self) -> dict[int, int]:
        """Calendar months of each checkpoint year that overlap the window.

        Taken from the window, never from the data: 2019 from February has 11.
        """
        out: dict[int, int] = {}
        for lo, hi in self.ranges():
            y, m = lo.year, lo.month
            while dt.datetime(y, m, 1) < hi:
                out[y] = out.get(y, 0) + 1
                y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        return out

    def year_bounds(self) -> dict[int, tuple[dt.datetime, dt.datetime]]:
        """First instant in the window, and the first one after the year, of each checkpoint year."""
        cutoff = _parse(self.start) if self.start else dt.datetime.min
        return {y: (max(dt.datetime(y, 1, 1), cutoff), dt.datetime(y + 1, 1, 1)) for y in sorted(self.months_per_year())}

    def baseline_year(self) -> int:
        """The first checkpoint year that has any month in the window."""
        return min(self.months_per_year())

    def latest_year(self) -> int:
        """The last checkpoint year that has any month in the window."""
        return max(self.months_per_year())

    def whole_years(self) -> "StudyWindow":
        """The same years with no cutoff."""
        return StudyWindow(self.years, None)

    def cutoff_shortfall(self, ts: Column | str) -> Column:
        """True for times in a checkpoint year but before the cutoff."""
        c = F.col(ts) if isinstance(ts, str) else ts
        if not self.start:
            return F.lit(False)
        return self.whole_years().contains(c) & (c < ntz_literal(self.start))


DEFAULT_WINDOW = StudyWindow()


def pickup_year(ts: Column | str) -> Column:
    return F.year(ts)


def pickup_month(ts: Column | str) -> Column:
    return F.month(ts)


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day of a wall-clock time; no zone shift on DST change days."""
    return F.hour(ts)


def _micros_of_day(c: Column) -> Column:
    whole = (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint") * 1_000_000
    return whole + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def wall_clock_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` on the wall clock.

    Built from calendar days and time of day only, so no session time zone
    takes part: a trip across a daylight-saving change lasts what its two
    wall-clock readings say.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    return days * 86_400_000_000 + _micros_of_day(e) - _micros_of_day(s)


def wall_clock_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` on the wall clock, truncated toward zero."""
    micros = wall_clock_micros(start, end)
    return ((micros - micros % 1_000_000) / 1_000_000).cast("bigint")
