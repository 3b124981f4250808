"""Approximate aggregates against brute-force answers computed from the same rows."""

import pytest
from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.plans.outages import counted_outages
from gridlens.sources.tables import Inputs


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equipment_per_class_tolerance(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = {r[0]: r[1] for r in jobs.approx_equipment_per_class(spark, base).collect()}
    kept = counted_outages(Inputs(spark, base)["outages"])
    exact = {r[0]: r[1] for r in kept.groupBy("class").agg(F.count_distinct("equipment_id")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_impact_quantiles_rank_tolerance(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = {r["class"]: r for r in jobs.approx_impact_quantiles(spark, base).collect()}
    kept = counted_outages(Inputs(spark, base)["outages"]).where(F.col("net_ci").isNotNull())
    values = {}
    for r in kept.select("class", "net_ci").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k]["rows"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = got[k][col]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
