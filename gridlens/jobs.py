"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads whole input tables (`<base_dir>/<table>.parquet`) and returns a lazy DataFrame;
no table is collected to the Spark driver (only short, bounded lists such as the hottest join
keys). The functions are thin: the logic lives in `plans`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.functions.geo import add_latlon
from gridlens.functions.text import has_prefix, login_number
from gridlens.operators.filters import since
from gridlens.operators.joins import left_join
from gridlens.operators.windows import global_rank, keep_repeated
from gridlens.plans import enrich, extract, failures, history, incidents, insights, interruptions, nearest, outages, quality, repairs, report, requests, visits
from gridlens.schemas import INPUT_TABLES
from gridlens.sources.sinks import scratch_folder
from gridlens.sources.tables import Inputs, parquet_scan, table_path


def _t(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(spark, base_dir)


# Orders ---------------------------------------------------------------------------------------

def orders_since_cutoff(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders created on or after the reporting cutoff."""
    return since(_t(spark, base_dir)["service_orders"], "created_at", cfg.since)


def orders_in_subtypes(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders whose subtype is exactly one of the reported codes."""
    return _t(spark, base_dir)["service_orders"].where(F.col("subtype").isin(list(cfg.subtypes)))


def distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows with exact copies removed."""
    return _t(spark, base_dir)["service_orders"].distinct()


def duplicate_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order rows exported more than once, with their number of copies."""
    return quality.duplicate_order_rows(_t(spark, base_dir)["service_orders"])


def latest_order_per_request(spark: SparkSession, base_dir: str) -> DataFrame:
    """One whole order row per request: latest completion with a total tie-break."""
    return extract.latest_orders(_t(spark, base_dir)["service_orders"])


def requests_newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order ranked by creation time, newest first, nulls last, ties sharing a rank."""
    orders = _t(spark, base_dir)["service_orders"].select("request_id", "cpu_code", "order_seq", "created_at")
    return global_rank(orders, [("created_at", True)]).select(
        "request_id", "cpu_code", "order_seq", "created_at", "rank")


def requests_by_id_and_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order ranked by request id then completion time, both descending, nulls last."""
    orders = _t(spark, base_dir)["service_orders"].select("request_id", "completed_at")
    return global_rank(orders, [("request_id", True), ("completed_at", True)]).select(
        "request_id", "completed_at", "rank")


def login_employee_numbers(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct login: whether it is an employee login and its employee number."""
    o = _t(spark, base_dir)["service_orders"]
    logins = o.select(F.col("created_by").alias("login")).unionByName(
        o.select(F.col("status_by").alias("login"))).where(F.col("login").isNotNull()).distinct()
    return logins.select("login", has_prefix(F.col("login"), cfg.login_prefixes).alias("is_employee"),
                         login_number(F.col("login"), cfg.login_prefixes).alias("employee_number"))


def order_localities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the six geography columns of its locality."""
    t = _t(spark, base_dir)
    loc = t["localities"].withColumnRenamed("locality_id", "l_locality_id")
    df = left_join(t["service_orders"], loc, [("locality_id", "l_locality_id")])
    return df.select("request_id", "cpu_code", "order_seq", "locality_id", "region", "municipality",
                     "district", "district_desc", "section", "section_desc")


def order_code_descriptions(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each order with its status, subtype and completion descriptions."""
    t = _t(spark, base_dir)
    df = extract.describe_orders(t["service_orders"], t["order_codes"], cfg)
    return df.select("request_id", "cpu_code", "order_seq", "status_desc", "subtype_desc", "completion_desc")


def crew_travel(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distance travelled and crew name of each crew work row."""
    t = _t(spark, base_dir)
    df = extract.crew_work(t["order_resources"], t["order_codes"], cfg)
    return df.select("request_id", "cpu_code", "order_seq", "crew_id", "km_travelled", "crew_name")


def orphan_order_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Note and crew-work keys with no matching order row."""
    t = _t(spark, base_dir)
    return quality.orphan_order_details(t["service_orders"], t["order_notes"], t["order_resources"])


# Notes ----------------------------------------------------------------------------------------

def note_equipment_codes(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The equipment code named in each order note."""
    df = enrich.tag_equipment(_t(spark, base_dir)["order_notes"], cfg)
    return df.select("request_id", "cpu_code", "order_seq", "equipment_id")


def note_tags(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The keyword tag of each order note."""
    df = enrich.classify_requests(_t(spark, base_dir)["order_notes"], cfg)
    return df.select("request_id", "cpu_code", "order_seq", "tag")


def note_equipment_impact(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recent outage impact of the equipment named in each order note."""
    t = _t(spark, base_dir)
    df = enrich.tag_equipment(t["order_notes"], cfg)
    df = outages.attach_outage_impact(df, outages.equipment_impact(t["outages"], cfg))
    return df.select("request_id", "cpu_code", "order_seq", "equipment_id", "net_ci")


def repeated_note_descriptions(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every note whose non-empty description occurs in two or more notes, with the count."""
    notes = _t(spark, base_dir)["order_notes"].select("request_id", "cpu_code", "order_seq", "description")
    notes = notes.withColumn("description", extract.empty_as_null("description"))
    return keep_repeated(notes, "description", "occurrences")


# Outages --------------------------------------------------------------------------------------

def parquet_scan_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outage facts as delivered."""
    return parquet_scan(spark, table_path(base_dir, "outages"))


def recent_outages(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outages in the look-back window up to as_of, with no upper bound."""
    return outages.recent(_t(spark, base_dir)["outages"], cfg)


def accidental_network_outages(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Accidental outages on the distribution network."""
    return outages.accidental_network(_t(spark, base_dir)["outages"], cfg)


def outages_excluding_types(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outages without the excluded equipment types; unknown types stay."""
    return outages.without_excluded_types(_t(spark, base_dir)["outages"], cfg)


def outage_classes(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each outage's equipment type recoded into the two equipment classes."""
    df = _t(spark, base_dir)["outages"]
    return df.select("equipment_id", "equipment_type", outages.equipment_class(cfg).alias("class"))


def outage_totals(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recent accidental network impact per equipment and class."""
    return outages.outage_totals(_t(spark, base_dir)["outages"], cfg)


def top_equipment_impact(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The twenty equipment-class pairs with the largest recent impact."""
    return insights.top_equipment_impact(_t(spark, base_dir), cfg)


def approx_equipment_per_class(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate number of distinct equipment ids with counted outages, per class."""
    return insights.equipment_per_class(_t(spark, base_dir)["outages"], cfg)


def approx_impact_quantiles(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median and 95th percentile of counted outage impact, per class."""
    return insights.impact_quantiles(_t(spark, base_dir)["outages"], cfg)


def equipment_outage_trend(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly accidental network impact per equipment class over the whole history."""
    return outages.outage_impact_trend(_t(spark, base_dir)["outages"], cfg)


# Network and groups ---------------------------------------------------------------------------

def pole_latlon(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each pole's UTM coordinates as WGS84 latitude and longitude."""
    poles = _t(spark, base_dir)["poles"].select("pole_id", "easting", "northing")
    return add_latlon(poles, "easting", "northing", cfg.utm_zone, cfg.utm_south)


def active_pole_coordinates(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each consumer with the coordinates of its pole when the pole is active."""
    t = _t(spark, base_dir)
    df = extract.consumer_locations(t["consumers"], t["poles"], cfg)
    return df.select("consumer_id", "pole_id", "book_code", "easting", "northing")


def current_consumer_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each consumer with its current group and group name."""
    t = _t(spark, base_dir)
    groups = extract.consumer_group_names(t["consumer_groups"], t["group_info"]).withColumnRenamed(
        "consumer_id", "g_consumer_id")
    df = left_join(t["consumers"], groups, [("consumer_id", "g_consumer_id")])
    return df.select("consumer_id", "group_id", "group_name")


def consumers_without_current_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumers with no open-ended group row, or more than one."""
    t = _t(spark, base_dir)
    return quality.consumers_without_current_group(t["consumers"], t["consumer_groups"])


def task_force_groups(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Watch-list rows marked for the task force, ids read as numbers."""
    return enrich.watch_set(_t(spark, base_dir)["watch_list"], cfg)


def group_labels(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Critical flag and readable label of every named group."""
    t = _t(spark, base_dir)
    df = enrich.group_flag_and_label(t["group_info"], enrich.watch_set(t["watch_list"], cfg), cfg)
    return df.select("group_id", "critical_flag", "group_label")


def employee_directory_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directory rows with the employee id read leniently as a whole number."""
    df = enrich.directory_numbers(_t(spark, base_dir)["employees"])
    return df.select("employee_id", "employee_name", "employee_number")


# Requests -------------------------------------------------------------------------------------

def request_extract(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per reported request with its eleven lookups."""
    return extract.request_extract(_t(spark, base_dir), cfg)


def request_equipment_codes(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Equipment code in each current request's note descriptions."""
    return requests.request_equipment_codes(_t(spark, base_dir), cfg)


def request_tags(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keyword tag of each current request's note descriptions."""
    return requests.request_tags(_t(spark, base_dir), cfg)


def request_user_labels(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Creator and updater labels of each current request."""
    return requests.request_user_labels(_t(spark, base_dir), cfg)


def critical_group_flags(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Critical-group flag and label of each current request."""
    return requests.critical_group_flags(_t(spark, base_dir), cfg)


def request_outage_impact(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recent outage impact of the equipment each reported request names."""
    return requests.request_outage_impact(_t(spark, base_dir), cfg)


def repeated_request_descriptions(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reported requests whose description is shared by another request."""
    return requests.repeated_request_descriptions(_t(spark, base_dir), cfg)


def request_geolocation(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latitude and longitude of each current request from its consumer's active pole."""
    return requests.request_geolocation(_t(spark, base_dir), cfg)


def service_request_report(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The enriched requests table (33 columns, latitude and longitude)."""
    t = _t(spark, base_dir)
    quality.require_inputs({n: t.raw(n) for n in INPUT_TABLES})
    return report.service_request_report(t, cfg)


def repeated_description_report(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The enriched requests whose description repeats (33 columns, UTM coordinates)."""
    t = _t(spark, base_dir)
    quality.require_inputs({n: t.raw(n) for n in INPUT_TABLES})
    return report.repeated_description_report(t, cfg)


# Quality and summaries ------------------------------------------------------------------------

def input_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and schema findings of the twelve raw inputs."""
    t = _t(spark, base_dir)
    return quality.input_schema_check(spark, {n: t.raw(n) for n in INPUT_TABLES})


def code_dictionary_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary keys listed with different descriptions."""
    return quality.code_dictionary_check(_t(spark, base_dir)["order_codes"])


def lookup_match_report(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Unmatched and multiply matched keys of each lookup of the extract."""
    return quality.lookup_match_report(_t(spark, base_dir), cfg)


def critical_group_summary(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current requests and their outage impact per task-force group."""
    return insights.critical_group_summary(_t(spark, base_dir), cfg)


def equipment_repeat_requests(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Equipment named by two or more current requests, with its impact."""
    return insights.equipment_repeat_requests(_t(spark, base_dir), cfg)


def open_request_backlog(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open current requests per region and subtype."""
    return insights.open_request_backlog(_t(spark, base_dir), cfg)


def request_crew_km(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Crew rows and distance travelled per current request."""
    return insights.request_crew_km(_t(spark, base_dir), cfg)


def tag_region_counts(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current requests per keyword tag and region."""
    return insights.tag_region_counts(_t(spark, base_dir), cfg)


def employee_request_counts(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current requests created and last updated per employee."""
    return insights.employee_request_counts(_t(spark, base_dir), cfg)


def request_turnaround(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hours from creation to completion per completed current request."""
    return insights.request_turnaround(_t(spark, base_dir), cfg)


def municipality_outage_exposure(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recent outage impact named by current requests, per municipality."""
    return insights.municipality_outage_exposure(_t(spark, base_dir), cfg)


def crew_daily_km(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Work rows, orders and kilometres per crew and service day."""
    return insights.crew_daily_km(_t(spark, base_dir), cfg)


def status_subtype_counts(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current requests and open requests per status and subtype."""
    return insights.status_subtype_counts(_t(spark, base_dir), cfg)


# Publishing -----------------------------------------------------------------------------------

def publish_outputs(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    run_id: str | None = None, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the report end to end and publish both tables and a completion marker.

    Without `out_dir`, a fresh folder under the session's shared checkpoint folder is used.
    """
    t = _t(spark, base_dir)
    tables = {n: t.raw(n) for n in INPUT_TABLES}
    out_dir = out_dir or scratch_folder(spark, "service-request-report")
    return report.publish_outputs(spark, tables, out_dir, run_id or uuid.uuid4().hex, cfg)


# Streams --------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, label: str, out: str | None, checkpoint: str | None):
    root = scratch_folder(spark, label) if out is None or checkpoint is None else None
    return out or f"{root}/out", checkpoint or f"{root}/checkpoint"


def _table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table as a stream: every file of its folder, now and later, or the one file it is."""
    from gridlens.schemas import INPUT_SCHEMAS
    from gridlens.sources.sinks import is_folder
    from gridlens.sources.tables import table_path
    from gridlens.streaming.jobs import table_stream
    if is_folder(spark, table_path(base_dir, name)):
        return table_stream(spark, table_path(base_dir, name), INPUT_SCHEMAS[name])
    return table_stream(spark, base_dir, INPUT_SCHEMAS[name], file_glob=f"{name}.parquet")


def note_tags_stream(spark: SparkSession, base_dir: str, out: str | None = None,
                     checkpoint: str | None = None, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tag order notes as they arrive in a stream, each row written exactly once."""
    from gridlens.streaming import jobs as S
    out, checkpoint = _stream_dirs(spark, "note-tags-stream", out, checkpoint)
    return S.note_tags_stream(spark, _table_stream(spark, base_dir, "order_notes"), out, checkpoint, cfg)


def critical_requests_stream(spark: SparkSession, base_dir: str, out: str | None = None,
                             checkpoint: str | None = None, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag arriving orders whose consumer's current group is on the task-force watch list."""
    from gridlens.streaming import jobs as S
    t = _t(spark, base_dir)
    out, checkpoint = _stream_dirs(spark, "critical-requests-stream", out, checkpoint)
    return S.critical_requests_stream(spark, _table_stream(spark, base_dir, "service_orders"),
                                      t["consumer_groups"], t["watch_list"], out, checkpoint, cfg)


def outage_totals_stream(spark: SparkSession, base_dir: str, out: str | None = None,
                         checkpoint: str | None = None, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recent outage totals kept current while outage facts arrive as a stream."""
    from gridlens.streaming import jobs as S
    out, checkpoint = _stream_dirs(spark, "outage-totals-stream", out, checkpoint)
    return S.outage_totals_stream(spark, _table_stream(spark, base_dir, "outages"), out, checkpoint, cfg)


def latest_order_stream(spark: SparkSession, base_dir: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """The latest order row per request, kept current while order rows arrive as a stream."""
    from gridlens.streaming import jobs as S
    out, checkpoint = _stream_dirs(spark, "latest-order-stream", out, checkpoint)
    return S.latest_order_stream(spark, _table_stream(spark, base_dir, "service_orders"), out, checkpoint)


def repeated_descriptions_stream(spark: SparkSession, base_dir: str, out: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Note descriptions seen two or more times, tracked while notes arrive as a stream."""
    from gridlens.streaming import jobs as S
    out, checkpoint = _stream_dirs(spark, "repeated-descriptions-stream", out, checkpoint)
    return S.repeated_descriptions_stream(spark, _table_stream(spark, base_dir, "order_notes"), out, checkpoint)


# Crews, incidents and repairs -------------------------------------------------------------------

def request_incidents(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current requests close in place and time, grouped into probable incidents."""
    return incidents.request_incidents(_t(spark, base_dir), cfg)


def crew_time_on_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours and orders of each crew per day on site."""
    t = _t(spark, base_dir)
    return visits.time_on_site(visits.crew_visits(t["order_resources"], t["service_ends"]))


def request_repair_effect(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outage impact of the equipment of each completed request, before its creation and after its completion."""
    return repairs.request_repair_effect(_t(spark, base_dir), cfg)


def equipment_outage_risk(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                          cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """How likely each equipment is to fail again in the look-back period, by a model trained on earlier failures."""
    folder = model_dir or scratch_folder(spark, "outage-risk-model")
    return failures.equipment_outage_risk(_t(spark, base_dir)["outages"], folder, cfg)


def equipment_failures_by_period(spark: SparkSession, base_dir: str, out: str | None = None,
                                 cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Different equipment that failed in any run of months, per class, from stored monthly summaries."""
    folder = out or scratch_folder(spark, "monthly-failures")
    return failures.failures_by_period(failures.store_monthly_failures(_t(spark, base_dir)["outages"], folder, cfg))


def outage_bursts_stream(spark: SparkSession, base_dir: str, out: str | None = None, checkpoint: str | None = None,
                         cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bursts of repeated failures of one equipment, each written once it has ended."""
    from gridlens.streaming import jobs as S
    out, checkpoint = _stream_dirs(spark, "outage-bursts-stream", out, checkpoint)
    return S.outage_bursts_stream(spark, _table_stream(spark, base_dir, "outages"), out, checkpoint, True, cfg)


# History and targets ------------------------------------------------------------------------------

def request_group_at_creation(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The group each current request's consumer belonged to when the request was created."""
    return history.request_group_at_creation(_t(spark, base_dir), cfg)


def group_continuity_indices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly hours without supply and interruptions per consumer of each group."""
    return history.group_continuity_indices(_t(spark, base_dir))


def request_sla_breaches(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current requests per region that are open or were completed later than their target."""
    return history.request_sla_breaches(_t(spark, base_dir), cfg)


# Interruptions and places -------------------------------------------------------------------------

def repeated_equipment_requests_by_municipality(spark: SparkSession, base_dir: str,
                                                cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Equipment named by two or more current requests of one municipality."""
    return insights.repeated_equipment_by_municipality(_t(spark, base_dir), cfg)


def critical_group_causes(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The equipment behind the recent hours without supply of every watched group."""
    return interruptions.critical_group_causes(_t(spark, base_dir), cfg)


def group_critical_days(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days on which a group had far more interruptions than usual."""
    return interruptions.group_critical_days(_t(spark, base_dir), cfg)


def requests_during_interruptions(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which current requests were made while supply to the consumer's group was interrupted."""
    return interruptions.requests_during_interruptions(_t(spark, base_dir), cfg)


def equipment_failing_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of equipment that often interrupt the same group on the same day."""
    return interruptions.equipment_failing_together(_t(spark, base_dir)["interruptions"])


def nearest_active_pole(spark: SparkSession, base_dir: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The nearest active pole for consumers that no active pole locates."""
    return nearest.nearest_active_pole(_t(spark, base_dir), cfg)
