"""Incidents against a full comparison of all pairs."""

import datetime as dt

import numpy as np
import pytest

from gridlens import jobs
from gridlens.plans.incidents import group_requests
from gridlens.testing import duckdb_rows
from gridlens.plans.reference_sql import CURRENT_ORDERS

POINTS = f"""
SELECT DISTINCT o.request_id, o.created_at, p.easting, p.northing FROM ({CURRENT_ORDERS}) o
JOIN consumers c USING (consumer_id) JOIN poles p USING (pole_id)
WHERE p.pole_status = 'AT' AND p.easting IS NOT NULL AND p.northing IS NOT NULL AND NOT (p.easting = 0 AND p.northing = 0)
"""


def compare_all(points: list[tuple]) -> set[tuple]:
    ids = np.array([p[0] for p in points])
    at = np.array([p[1] for p in points], "datetime64[us]").astype(np.int64)
    x, y = np.array([p[2] for p in points]), np.array([p[3] for p in points])
    root = {i: i for i in ids.tolist()}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for k in range(len(ids)):
        near = (np.abs(at - at[k]) <= 86_400_000_000) & ((x - x[k]) ** 2 + (y - y[k]) ** 2 <= 250_000)
        for other in ids[near].tolist():
            a, b = find(int(ids[k])), find(other)
            root[max(a, b)] = min(a, b)
    incident = {i: find(i) for i in root}
    sizes = {r: list(incident.values()).count(r) for r in set(incident.values())}
    return {(i, r, sizes[r]) for i, r in incident.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incidents_match_a_full_comparison(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    found = [tuple(r) for r in jobs.request_incidents(spark, base).collect()]
    assert len(found) == len(set(found)) and set(found) == compare_all(duckdb_rows(POINTS, base)[1])


def test_dense_squares_borders_and_exact_limits(spark):
    start, rng = dt.datetime(2025, 1, 1), np.random.default_rng(4)
    points = [(i, start + dt.timedelta(hours=float(h)), float(x), float(y)) for i, (h, x, y) in enumerate(zip(
        rng.uniform(0, 9000, 1500), rng.choice([10.0, 340.0, 900.0, 2000.0], 1500), rng.uniform(-800, 800, 1500).round()))]
    # Exactly 24 hours and 500 metres apart still link; a microsecond or a metre more doesn't.
    day = dt.timedelta(days=1)
    points += [(5000, start, 9000.0, 0.0), (5001, start + day, 9500.0, 0.0), (5002, start + 2 * day, 9000.0, 0.0),
               (6000, start, 20000.0, 0.0), (6001, start + day + dt.timedelta(microseconds=1), 20000.0, 0.0),
               (7000, start, 30000.0, 0.0), (7001, start, 30501.0, 0.0), (7002, start, 40000.0, 0.0), (7001, start, 40400.0, 0.0)]
    frame = spark.createDataFrame(points, "request_id long, created_at timestamp_ntz, easting double, northing double")
    assert {tuple(r) for r in group_requests(frame).collect()} == compare_all(points)
    assert group_requests(frame.limit(0)).count() == 0
