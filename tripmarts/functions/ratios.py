"""Share, change and ratio expressions, rounded half away from zero.

Spark's ``round`` rounds half up (away from zero) on the decimal form of a
double, so 6.25 becomes 6.3; ``bround`` would give 6.2.  Operand order
``100 * part / whole`` is kept everywhere so results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of every published percentage and ratio.
DECIMALS = 1


def percent(part: Column, whole: Column, decimals: int = DECIMALS) -> Column:
    """``round(100 * part / whole)``; NULL when ``whole`` is 0 or NULL."""
    return F.round(F.try_divide(F.lit(100) * part, whole), decimals)


def ratio(num: Column, den: Column, decimals: int = DECIMALS) -> Column:
    """``round(num / den)``; NULL when either side is NULL or ``den`` is 0."""
    return F.round(F.try_divide(num, den), decimals)


def difference(a: Column, b: Column, decimals: int = DECIMALS) -> Column:
    """``round(a - b)``, for changes between already rounded shares."""
    return F.round(a - b, decimals)
