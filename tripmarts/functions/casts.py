"""Strict casts that fail loudly whatever the session's ANSI setting.

A zone id that is not an integer, or a trip id outside ``int`` range, must
stop the job rather than turn into NULL and silently drop trips from a mart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target types whose casts can lose values (overflow or unparsable text).
NARROWING = {"int", "integer", "bigint", "long", "smallint", "tinyint"}


def strict_cast(c: Column, dtype: str, name: str) -> Column:
    """Cast ``c`` to ``dtype``; NULL stays NULL, any other failed cast raises."""
    if dtype.lower() not in NARROWING:
        return c.cast(dtype)
    message = F.concat(F.lit(f"{name}: cannot cast to {dtype}: "), c.cast("string"))
    return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(
        F.coalesce(c.try_cast(dtype), F.raise_error(message).cast(dtype))
    )
