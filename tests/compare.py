"""Multiset comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df: DataFrame):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, expected_rows, expected_cols=None) -> None:
    got = bag(spark_rows(df))
    want = bag(expected_rows)
    if expected_cols is not None:
        assert list(df.columns) == list(expected_cols), (df.columns, expected_cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
