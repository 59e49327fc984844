"""Trip duration quantiles against a brute-force nearest-rank computation."""

from __future__ import annotations

import math

import pytest

from tests.conftest import duck
from tripmarts import jobs
from tripmarts.plans import profiles


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_duration_quantiles_are_exact_nearest_ranks(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    got = {(r.year, r.mode): r for r in jobs.trip_duration_by_mode(spark, root).collect()}
    rows = duck(root).execute(
        """
        WITH t AS (
            SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, 'yellow' AS mode FROM yellow_trips_old
            UNION ALL SELECT tpep_pickup_datetime, tpep_dropoff_datetime, 'yellow' FROM yellow_trips_new
            UNION ALL SELECT pickup_datetime, dropoff_datetime, 'rideshare' FROM rideshare_trips
        )
        SELECT CAST(year(p) AS INTEGER), mode, date_diff('microsecond', p, d) // 1000000
        FROM t
        WHERE year(p) IN (2019, 2020, 2025) AND p >= TIMESTAMP '2019-02-01 00:00:00' AND d > p
        """
    ).fetchall()
    groups: dict = {}
    for y, m, s in rows:
        groups.setdefault((y, m), []).append(s)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].timed_trips == n
        for q, minutes in zip(profiles.DURATION_QUANTILES, (got[key].median_minutes, got[key].p90_minutes)):
            rank = math.ceil(round(q * n, 9))
            assert minutes == round(values[rank - 1] / 60.0, 2), (key, q)


def test_rank_uses_integer_arithmetic(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(n,) for n in (1, 2, 10, 70, 71, 1000)], "n bigint")
    got = [r[0] for r in df.select(profiles._rank_at(0.9, F.col("n"))).collect()]
    assert got == [math.ceil(9 * n / 10) for n in (1, 2, 10, 70, 71, 1000)]
