"""Declared schemas of the raw inputs and the column order of the outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "long": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "ts": TimestampNTZType(),
}


def _schema(spec: str) -> StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


INPUT_SCHEMAS: dict[str, StructType] = {
    "service_orders": _schema(
        "request_id long, cpu_code int, order_seq int, consumer_id long, locality_id int,"
        " order_type string, subtype string, created_at ts, created_by string, status_type string,"
        " status_code string, status_at ts, status_by string, completed_at ts, completion_type string"
    ),
    "order_notes": _schema(
        "request_id long, cpu_code int, order_seq int, description string, execution_note string"
    ),
    "order_resources": _schema(
        "request_id long, cpu_code int, order_seq int, service_started_at ts, km_start double,"
        " km_end double, crew_id long, crew_type string"
    ),
    "order_codes": _schema("kind string, scope string, subtype string, code string, description string"),
    "localities": _schema(
        "locality_id int, region string, municipality string, district string, district_desc string,"
        " section string, section_desc string"
    ),
    "consumers": _schema("consumer_id long, book_code string, pole_id long"),
    "poles": _schema("pole_id long, pole_status string, easting double, northing double"),
    "consumer_groups": _schema("consumer_id long, group_id long, valid_to ts"),
    "group_info": _schema("group_id long, group_name string"),
    "watch_list": _schema("group_id string, group_name string, status string"),
    "employees": _schema("employee_id string, employee_name string, org_unit string, employee_status string"),
    "outages": _schema(
        "reference_date ts, outage_type string, network_area string, equipment_type string,"
        " equipment_id string, net_ci double"
    ),
}

INPUT_TABLES: tuple[str, ...] = tuple(INPUT_SCHEMAS)

# Tables that the report doesn't read: crew sign-offs, interruptions per group and completion targets.
FURTHER_SCHEMAS: dict[str, StructType] = {
    "service_ends": _schema("request_id long, cpu_code int, order_seq int, crew_id long, service_ended_at ts"),
    "interruptions": _schema(
        "interruption_id long, reference_date ts, equipment_id string, restored_at ts, group_id long, consumers long"
    ),
    "service_targets": _schema("subtype string, target_hours double"),
}
TABLE_SCHEMAS: dict[str, StructType] = INPUT_SCHEMAS | FURTHER_SCHEMAS

ORDER_COLUMNS: tuple[str, ...] = tuple(INPUT_SCHEMAS["service_orders"].fieldNames())
ORDER_KEY: tuple[str, ...] = ("request_id", "cpu_code", "order_seq")

# The one-row-per-request extract, in output order.
EXTRACT_COLUMNS: tuple[str, ...] = (
    "request_id", "consumer_id", "book_code", "created_at", "created_by", "subtype", "subtype_desc",
    "status_at", "status_code", "status_desc", "status_by", "service_started_at", "km_travelled",
    "crew_name", "completed_at", "completion_desc", "description", "execution_note", "region",
    "municipality", "district", "district_desc", "section", "section_desc", "easting", "northing",
    "group_id", "group_name",
)

# Enrichment columns added after the extract, in the order the report adds them.
ENRICHED_COLUMNS: tuple[str, ...] = (
    "equipment_id", "status_by_employee_status", "critical_flag", "group_label", "tag", "net_ci",
)

# The enriched requests table: the extract without the group name, then the enrichment, with
# latitude and longitude in place of the UTM coordinates.
REPORT_COLUMNS: tuple[str, ...] = tuple(
    c for c in EXTRACT_COLUMNS if c not in ("easting", "northing", "group_name")
) + ENRICHED_COLUMNS + ("latitude", "longitude")

# The repeated-descriptions table keeps the UTM coordinates instead of latitude and longitude.
REPEATED_COLUMNS: tuple[str, ...] = tuple(
    c for c in EXTRACT_COLUMNS if c != "group_name"
) + ENRICHED_COLUMNS
