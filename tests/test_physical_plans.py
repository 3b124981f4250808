"""Physical plans: filters reach the scan, top-1 per key is partial, the report stays in the JVM."""

from gridlens import jobs
from gridlens.plans.outages import attach_outage_impact, equipment_impact


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cutoff_and_subtype_filters_reach_the_scan(spark, data_dir):
    df = jobs.request_extract(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(created_at,2025-01-01T00:00)" in text
    assert "In(subtype, [669,674,722,724,726,727])" in text


def test_outage_filters_reach_the_scan(spark, data_dir):
    df = jobs.outage_totals(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(reference_date,2026-04-02T00:00)" in text
    assert "EqualTo(outage_type,ACIDENTAL)" in text and "EqualTo(network_area,REDE)" in text
    assert "ReadSchema: struct<reference_date:timestamp_ntz,outage_type:string,network_area:string," \
           "equipment_type:string,equipment_id:string,net_ci:double>" in text


def test_latest_row_per_request_is_limited_before_the_shuffle(spark, data_dir):
    df = jobs.latest_order_per_request(spark, f"{data_dir}/sf0.001")
    assert "WindowGroupLimit" in plan_text(df)


def test_report_runs_no_python(spark, data_dir):
    text = plan_text(jobs.service_request_report(spark, f"{data_dir}/sf0.001"))
    for python_node in ("EvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert python_node not in text


def test_report_distinct_reuses_the_request_partitioning(spark, data_dir):
    import re

    text = plan_text(jobs.service_request_report(spark, f"{data_dir}/sf0.001"))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)
    assert exchanges, "expected shuffles in the plan"
    assert not any("latitude" in keys for keys in exchanges)


def test_texts_of_codes_and_localities_are_never_shuffled(spark, data_dir):
    lines = plan_text(jobs.request_extract(spark, f"{data_dir}/sf0.001")).splitlines()
    lookups = [i for i, line in enumerate(lines) if "Join [locality_id" in line or "Join [status_type" in line]
    assert len(lookups) == 2
    assert not any("Exchange hashpartitioning" in line for line in lines[:max(lookups)])


def test_small_lookups_are_still_broadcast(spark, data_dir):
    df = jobs.note_equipment_impact(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert "BroadcastHashJoin" in plan_text(df)
