"""The service-request report: enriched requests and the requests with repeated descriptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.operators.windows import keep_repeated
from gridlens.plans.enrich import (
    classify_requests,
    flag_critical_groups,
    geolocate,
    label_users,
    tag_equipment,
)
from gridlens.plans.extract import gathered_orders, latest_request_rows
from gridlens.plans.outages import attach_outage_impact, equipment_impact
from gridlens.schemas import REPEATED_COLUMNS, REPORT_COLUMNS


def enriched_requests(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The extract with equipment code, user labels, critical group, tag and outage impact.

    UTM coordinates are still present; both published tables branch from this plan.
    """
    # The equipment code and its impact depend only on the description, so they are attached to the
    # gathered orders before the latest row per request is picked. The remaining lookups are small and
    # broadcast, so the output keeps the request-id partitioning of that step and the final distinct
    # needs no shuffle of its own.
    df = tag_equipment(gathered_orders(t, cfg), cfg)
    df = attach_outage_impact(df, equipment_impact(t["outages"], cfg))
    df = latest_request_rows(df, t, cfg, ["equipment_id", "net_ci"])
    df = label_users(df, t["employees"], cfg)
    df = flag_critical_groups(df, t["watch_list"], cfg)
    df = classify_requests(df, cfg)
    return df.select(*REPEATED_COLUMNS)


def service_requests(enriched: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Enriched requests with latitude and longitude in place of UTM; identical rows once."""
    return geolocate(enriched, cfg).select(*REPORT_COLUMNS).distinct()


def repeated_requests(enriched: DataFrame) -> DataFrame:
    """Distinct enriched rows whose non-null description is shared by another distinct row."""
    return keep_repeated(enriched.distinct(), "description").select(*REPEATED_COLUMNS)


def service_request_report(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return service_requests(enriched_requests(t, cfg), cfg)


def repeated_description_report(t: Mapping[str, DataFrame], cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return repeated_requests(enriched_requests(t, cfg))




def publish_outputs(spark, tables: Mapping[str, DataFrame], out_dir: str, run_id: str,
                    cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the report and publish both tables, then an empty completion marker for the run.

    The inputs are checked against their declared schemas before any work. Both tables come
    from one enriched plan, persisted at the branch so it is computed once for the two writes.
    Each write replaces its folder; any error propagates and the marker (written last, under
    `_markers/<run_id>`) is then never created. A rerun overwrites partial output; a run id
    that has completed can't be used again, so a marker never stands beside a failed write. Returns one row
    per output with the row count of a fresh read.
    """
    from pyspark.sql import functions as F
    from pyspark.storagelevel import StorageLevel

    from gridlens.plans.quality import require_inputs
    from gridlens.sources.sinks import path_exists, write_empty_marker

    marker = f"{out_dir}/_markers/{run_id}"
    if path_exists(spark, marker):
        raise FileExistsError(f"run {run_id} has completed before; publish again under a new run id")
    require_inputs(tables)
    enriched = enriched_requests(tables, cfg).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {
            "requests": service_requests(enriched, cfg),
            "repeated_requests": repeated_requests(enriched),
        }
        for name, df in outputs.items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    finally:
        enriched.unpersist()
    write_empty_marker(spark, marker)
    counts = [spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("output"), "rows") for name in outputs]
    return counts[0].unionByName(counts[1])
