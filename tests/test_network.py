"""Routes per period and the ranking of zones, which come out within stated bounds of the exact values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.conftest import duck
from tripmarts import jobs
from tripmarts.plans import network
from tripmarts.plans.sql import reference_sql, with_shared_definitions


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_routes_are_counted_within_five_percent(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    want = {(p, m): n for p, m, n in duck(root).execute(reference_sql("distinct_routes_by_period")).fetchall()}
    got = {(r["period"], r["mode"]): r["routes"] for r in jobs.distinct_routes_by_period(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def _exact_scores(flows: list[tuple[int, int, int]]) -> dict[int, float]:
    zones = sorted({z for a, b, _ in flows for z in (a, b)})
    at, n = {z: i for i, z in enumerate(zones)}, len(zones)
    passed = np.zeros((n, n))
    for a, b, trips in flows:
        passed[at[b], at[a]] += trips
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    return dict(zip(zones, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_zone_scores_are_those_of_the_exact_solution(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    flows = duck(root).execute(with_shared_definitions(
        "SELECT year(pickup_datetime), mode, pu_location_id, do_location_id, COUNT(*) FROM ("
        "SELECT pickup_datetime, pu_location_id, do_location_id, 'yellow' AS mode FROM silver_yellow UNION ALL "
        "SELECT pickup_datetime, pu_location_id, do_location_id, 'rideshare' FROM silver_rideshare) AS trips "
        "WHERE pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265) GROUP BY 1, 2, 3, 4"
    )).fetchall()
    want = {}
    for group in {f[:2] for f in flows}:
        want |= {(*group, z): s for z, s in _exact_scores([f[2:] for f in flows if f[:2] == group]).items()}
    got = {tuple(r)[:3]: r["score"] for r in jobs.zone_importance(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] / want[k] - 1) < 0.001 for k in want)


def test_zone_scores_where_flows_settle_slowly(spark):
    """A chain without a way back, a ring of two, and a zone that only leads to itself."""
    flows = [(1, 2, 5), (2, 3, 5), (3, 4, 1), (5, 6, 1), (6, 5, 9), (7, 7, 2), (1, 264, 50)]
    trips = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1), a, b, "yellow") for a, b, n in flows for _ in range(n)],
        "pickup_datetime timestamp_ntz, pu_location_id int, do_location_id int, mode string",
    )
    want = _exact_scores(flows[:-1])
    got = {r["location_id"]: r["score"] for r in network.zone_importance(trips).collect()}
    assert got.keys() == want.keys() and all(abs(got[z] / want[z] - 1) < 0.001 for z in want)
    assert network.zone_importance(trips.limit(0)).collect() == []
