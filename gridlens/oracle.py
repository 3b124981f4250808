"""Reference SQL per query name, for checking the Spark jobs against DuckDB."""

from __future__ import annotations

from gridlens.plans import reference_sql as R
from gridlens.plans import history, interruptions, nearest, repairs, visits


def oracle_queries() -> dict[str, str]:
    """DuckDB statements over the input tables (registered as views under their names)."""
    return {
        "login_employee_numbers": R.LOGIN_EMPLOYEE_NUMBERS_SQL,
        "employee_directory_numbers": R.EMPLOYEE_DIRECTORY_NUMBERS_SQL,
        "crew_travel": R.CREW_TRAVEL_SQL,
        "order_localities": R.ORDER_LOCALITIES_SQL,
        "outage_classes": R.OUTAGE_CLASSES_SQL,
        "outage_date_text_parse": R.OUTAGE_DATE_TEXT_PARSE_SQL,
        "distinct_orders": R.DISTINCT_ORDERS_SQL,
        "requests_newest_first": R.REQUESTS_NEWEST_FIRST_SQL,
        "requests_by_id_and_completion": R.REQUESTS_BY_ID_AND_COMPLETION_SQL,
        "code_dictionary_check": R.CODE_DICTIONARY_CHECK_SQL,
        "duplicate_order_rows": R.DUPLICATE_ORDER_ROWS_SQL,
        "orphan_order_details": R.ORPHAN_ORDER_DETAILS_SQL,
        "lookup_match_report": R.LOOKUP_MATCH_REPORT_SQL,
        "consumers_without_current_group": R.CONSUMERS_WITHOUT_CURRENT_GROUP_SQL,
        "service_request_report": R.SERVICE_REQUEST_REPORT_SQL,
        "repeated_description_report": R.REPEATED_DESCRIPTION_REPORT_SQL,
        "request_extract": R.REQUEST_EXTRACT_SQL,
        "publish_outputs": R.PUBLISH_OUTPUTS_SQL,
        "input_schema_check": R.INPUT_SCHEMA_CHECK_SQL,
        "outage_totals": R.OUTAGE_TOTALS_SQL,
        "request_outage_impact": R.REQUEST_OUTAGE_IMPACT_SQL,
        "request_user_labels": R.REQUEST_USER_LABELS_SQL,
        "critical_group_flags": R.CRITICAL_GROUP_FLAGS_SQL,
        "request_equipment_codes": R.REQUEST_EQUIPMENT_CODES_SQL,
        "request_tags": R.REQUEST_TAGS_SQL,
        "note_equipment_impact": R.NOTE_EQUIPMENT_IMPACT_SQL,
        "group_labels": R.GROUP_LABELS_SQL,
        "critical_requests_stream": R.CRITICAL_REQUESTS_STREAM_SQL,
        "parquet_scan": R.PARQUET_SCAN_SQL,
        "orders_since_cutoff": R.ORDERS_SINCE_CUTOFF_SQL,
        "orders_in_subtypes": R.ORDERS_IN_SUBTYPES_SQL,
        "accidental_network_outages": R.ACCIDENTAL_NETWORK_OUTAGES_SQL,
        "outages_excluding_types": R.OUTAGES_EXCLUDING_TYPES_SQL,
        "task_force_groups": R.TASK_FORCE_GROUPS_SQL,
        "recent_outages": R.RECENT_OUTAGES_SQL,
        "note_equipment_codes": R.NOTE_EQUIPMENT_CODES_SQL,
        "note_tags": R.NOTE_TAGS_SQL,
        "latest_order_per_request": R.LATEST_ORDER_PER_REQUEST_SQL,
        "repeated_note_descriptions": R.REPEATED_NOTE_DESCRIPTIONS_SQL,
        "repeated_request_descriptions": R.REPEATED_REQUEST_DESCRIPTIONS_SQL,
        "pole_latlon": R.POLE_LATLON_SQL,
        "request_geolocation": R.REQUEST_GEOLOCATION_SQL,
        "current_consumer_groups": R.CURRENT_CONSUMER_GROUPS_SQL,
        "active_pole_coordinates": R.ACTIVE_POLE_COORDINATES_SQL,
        "order_code_descriptions": R.ORDER_CODE_DESCRIPTIONS_SQL,
        "outage_totals_stream": R.OUTAGE_TOTALS_SQL,
        "latest_order_stream": R.LATEST_ORDER_PER_REQUEST_SQL,
        "repeated_descriptions_stream": R.REPEATED_DESCRIPTIONS_STREAM_SQL,
        "note_tags_stream": R.NOTE_TAGS_SQL,
        "critical_group_summary": R.CRITICAL_GROUP_SUMMARY_SQL,
        "equipment_repeat_requests": R.EQUIPMENT_REPEAT_REQUESTS_SQL,
        "open_request_backlog": R.OPEN_REQUEST_BACKLOG_SQL,
        "request_crew_km": R.REQUEST_CREW_KM_SQL,
        "top_equipment_impact": R.TOP_EQUIPMENT_IMPACT_SQL,
        "tag_region_counts": R.TAG_REGION_COUNTS_SQL,
        "employee_request_counts": R.EMPLOYEE_REQUEST_COUNTS_SQL,
        "request_turnaround": R.REQUEST_TURNAROUND_SQL,
        "municipality_outage_exposure": R.MUNICIPALITY_OUTAGE_EXPOSURE_SQL,
        "crew_daily_km": R.CREW_DAILY_KM_SQL,
        "status_subtype_counts": R.STATUS_SUBTYPE_COUNTS_SQL,
        "equipment_outage_trend": R.EQUIPMENT_OUTAGE_TREND_SQL,
        "crew_time_on_site": visits.CREW_TIME_ON_SITE_SQL,
        "request_repair_effect": repairs.REQUEST_REPAIR_EFFECT_SQL,
        "request_group_at_creation": history.REQUEST_GROUP_AT_CREATION_SQL,
        "group_continuity_indices": history.GROUP_CONTINUITY_INDICES_SQL,
        "request_sla_breaches": history.REQUEST_SLA_BREACHES_SQL,
        "repeated_equipment_requests_by_municipality": R.REPEATED_EQUIPMENT_BY_MUNICIPALITY_SQL,
        "critical_group_causes": interruptions.CRITICAL_GROUP_CAUSES_SQL,
        "group_critical_days": interruptions.GROUP_CRITICAL_DAYS_SQL,
        "requests_during_interruptions": interruptions.REQUESTS_DURING_INTERRUPTIONS_SQL,
        "equipment_failing_together": interruptions.EQUIPMENT_FAILING_TOGETHER_SQL,
        "nearest_active_pole": nearest.NEAREST_ACTIVE_POLE_SQL,
    }
