"""Every job that reads the tables directly, against its reference SQL, on small and odd tables."""

import pytest

from gridlens import jobs
from gridlens.oracle import oracle_queries
from gridlens.testing import compare

JOB_NAMES = {"parquet_scan": "parquet_scan_outages"}
DIRECT = [n for n in oracle_queries() if hasattr(jobs, JOB_NAMES.get(n, n))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", DIRECT)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    fn = getattr(jobs, JOB_NAMES.get(name, name))
    assert compare(fn(spark, base), oracle_queries()[name], base) == []


SKEW_SENSITIVE = ["request_extract", "service_request_report", "repeated_description_report",
                  "repeated_note_descriptions", "repeated_request_descriptions", "critical_group_flags",
                  "request_geolocation", "note_equipment_impact", "critical_group_summary"]


@pytest.mark.parametrize("name", SKEW_SENSITIVE)
def test_split_joins_match_reference_sql(spark, data_dir, split_joins, name):
    base = f"{data_dir}/odd"
    assert compare(getattr(jobs, name)(spark, base), oracle_queries()[name], base) == []
