"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark plans.

The statements run over the input tables registered as views under their own names. Shared
pieces (the current order of each request, the counted outages, the watch set) are written once
below and composed into each statement.
"""

from __future__ import annotations

# Reported requests: cutoff and subtype codes.
_SINCE = "TIMESTAMP '2025-01-01 00:00:00'"
_SUBTYPES = "('722', '724', '726', '674', '727', '669')"
# Outage window start: as_of 2026-07-01 minus 90 days.
_OUTAGES_FROM = "TIMESTAMP '2026-04-02 00:00:00'"
# Python-style white space at both ends of a text.
_WS = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"

_ORDER_TIEBREAK = (
    "completed_at DESC NULLS LAST, created_at DESC NULLS LAST, cpu_code DESC NULLS LAST, "
    "order_seq DESC NULLS LAST, consumer_id DESC NULLS LAST, locality_id DESC NULLS LAST, "
    "order_type DESC NULLS LAST, subtype DESC NULLS LAST, created_by DESC NULLS LAST, "
    "status_type DESC NULLS LAST, status_code DESC NULLS LAST, status_at DESC NULLS LAST, "
    "status_by DESC NULLS LAST, completion_type DESC NULLS LAST"
)

REPORTED_ORDERS = f"""
SELECT * FROM service_orders
WHERE created_at >= {_SINCE} AND subtype IN {_SUBTYPES}
"""

CURRENT_ORDERS = f"""
SELECT * FROM ({REPORTED_ORDERS}) o
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {_ORDER_TIEBREAK}) = 1
"""

COUNTED_OUTAGES = f"""
SELECT *, CASE WHEN equipment_type = 'PT' THEN 'T' ELSE 'C' END AS class
FROM outages
WHERE reference_date >= {_OUTAGES_FROM}
  AND outage_type = 'ACIDENTAL' AND network_area = 'REDE'
  AND (equipment_type IS NULL OR equipment_type NOT IN ('JP', 'BJ', 'UC'))
"""

OUTAGE_TOTALS_SQL = f"""
SELECT equipment_id, class, CAST(coalesce(sum(net_ci), 0) AS DOUBLE) AS net_ci
FROM ({COUNTED_OUTAGES}) c
WHERE equipment_id IS NOT NULL
GROUP BY equipment_id, class
"""

EQUIPMENT_IMPACT = f"""
SELECT equipment_id AS impact_equipment_id,
       coalesce(max(CASE WHEN class = 'C' THEN net_ci END),
                max(CASE WHEN class = 'T' THEN net_ci END)) AS impact
FROM ({OUTAGE_TOTALS_SQL}) t
GROUP BY equipment_id
"""


def _equipment(text: str) -> str:
    return f"nullif(regexp_extract({text}, '8[0-9]{{4}}[A-Za-z0-9]{{5}}'), '')"


def _strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WS}+|{_WS}+$', '', 'g')"


def _whole(text: str) -> str:
    d = f"try_cast({_strip(text)} AS DECIMAL(38,18))"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END)"


def _login_number(login: str) -> str:
    prefix = f"(starts_with(upper({login}), 'C') OR starts_with(upper({login}), 'T') OR starts_with(upper({login}), 'E'))"
    return f"(CASE WHEN {prefix} THEN try_cast(nullif(regexp_extract({login}, '[0-9]+'), '') AS BIGINT) END)"


def _tag(text: str) -> str:
    return (f"(CASE WHEN contains({text}, '#GML') THEN '#GML' "
            f"WHEN contains({text}, '#VCQSD') THEN '#VCQSD' ELSE 'OUTROS' END)")


def _impact(equipment: str) -> str:
    return f"(CASE WHEN {equipment} IS NOT NULL THEN coalesce(i.impact, 0.0) END)"


WATCH_SET = f"""
SELECT *, {_whole('group_id')} AS group_number FROM watch_list
WHERE lower({_strip('status')}) = 'força tarefa'
"""

WATCHED_GROUPS = f"SELECT DISTINCT group_number AS group_id FROM ({WATCH_SET}) w WHERE group_number IS NOT NULL"


def _latlon(e: str, n: str) -> tuple[str, str]:
    """Inverse UTM zone 22 south, Krüger series to fourth order in n."""
    f = 1 / 298.257223563
    a = 6378137.0
    nn = f / (2 - f)
    big_a = a / (1 + nn) * (1 + nn ** 2 / 4 + nn ** 4 / 64)
    beta = [nn / 2 - 2 * nn ** 2 / 3 + 37 * nn ** 3 / 96 - nn ** 4 / 360,
            nn ** 2 / 48 + nn ** 3 / 15 - 437 * nn ** 4 / 1440,
            17 * nn ** 3 / 480 - 37 * nn ** 4 / 840,
            4397 * nn ** 4 / 161280]
    delta = [2 * nn - 2 * nn ** 2 / 3 - 2 * nn ** 3 + 116 * nn ** 4 / 45,
             7 * nn ** 2 / 3 - 8 * nn ** 3 / 5 - 227 * nn ** 4 / 45,
             56 * nn ** 3 / 15 - 136 * nn ** 4 / 35,
             4279 * nn ** 4 / 630]
    k = 0.9996 * big_a
    xi = f"(({n} - 10000000.0) / {k!r})"
    eta = f"(({e} - 500000.0) / {k!r})"
    xi_p = xi + "".join(f" - {b!r} * sin({2 * j} * {xi}) * cosh({2 * j} * {eta})" for j, b in enumerate(beta, 1))
    eta_p = eta + "".join(f" - {b!r} * cos({2 * j} * {xi}) * sinh({2 * j} * {eta})" for j, b in enumerate(beta, 1))
    chi = f"asin(sin({xi_p}) / cosh({eta_p}))"
    phi = chi + "".join(f" + {d!r} * sin({2 * j} * {chi})" for j, d in enumerate(delta, 1))
    both = f"{e} IS NOT NULL AND {n} IS NOT NULL"
    lat = f"(CASE WHEN {both} THEN degrees({phi}) END)"
    lon = f"(CASE WHEN {both} THEN -51.0 + degrees(atan2(sinh({eta_p}), cos({xi_p}))) END)"
    return lat, lon


_LAT, _LON = _latlon("easting", "northing")

ORDER_COLS = ("request_id, cpu_code, order_seq, consumer_id, locality_id, order_type, subtype, created_at, "
              "created_by, status_type, status_code, status_at, status_by, completed_at, completion_type")

ORDERS_SINCE_CUTOFF_SQL = f"SELECT * FROM service_orders WHERE created_at >= {_SINCE}"
ORDERS_IN_SUBTYPES_SQL = f"SELECT * FROM service_orders WHERE subtype IN {_SUBTYPES}"
DISTINCT_ORDERS_SQL = "SELECT DISTINCT * FROM service_orders"
DUPLICATE_ORDER_ROWS_SQL = f"""
SELECT request_id, cpu_code, order_seq, created_at, count(*) AS copies
FROM service_orders GROUP BY ALL HAVING count(*) >= 2
""".replace("GROUP BY ALL", f"GROUP BY {ORDER_COLS}")
LATEST_ORDER_PER_REQUEST_SQL = f"""
SELECT * FROM service_orders
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {_ORDER_TIEBREAK}) = 1
"""
REQUESTS_NEWEST_FIRST_SQL = """
SELECT request_id, cpu_code, order_seq, created_at,
       rank() OVER (ORDER BY created_at DESC NULLS LAST) AS rank
FROM service_orders
"""
REQUESTS_BY_ID_AND_COMPLETION_SQL = """
SELECT request_id, completed_at,
       rank() OVER (ORDER BY request_id DESC NULLS LAST, completed_at DESC NULLS LAST) AS rank
FROM service_orders
"""
LOGIN_EMPLOYEE_NUMBERS_SQL = f"""
SELECT login,
       starts_with(upper(login), 'C') OR starts_with(upper(login), 'T') OR starts_with(upper(login), 'E') AS is_employee,
       {_login_number('login')} AS employee_number
FROM (SELECT created_by AS login FROM service_orders UNION SELECT status_by FROM service_orders) l
WHERE login IS NOT NULL
"""
EMPLOYEE_DIRECTORY_NUMBERS_SQL = f"""
SELECT employee_id, employee_name, {_whole('employee_id')} AS employee_number FROM employees
"""
CREW_TRAVEL_SQL = """
SELECT r.request_id, r.cpu_code, r.order_seq, r.crew_id, r.km_end - r.km_start AS km_travelled,
       c.description AS crew_name
FROM order_resources r
LEFT JOIN order_codes c
  ON c.kind = 'CREW' AND c.scope = r.crew_type AND c.code = CAST(r.crew_id AS VARCHAR)
"""
ORDER_LOCALITIES_SQL = """
SELECT o.request_id, o.cpu_code, o.order_seq, o.locality_id, l.region, l.municipality, l.district,
       l.district_desc, l.section, l.section_desc
FROM service_orders o LEFT JOIN localities l ON o.locality_id = l.locality_id
"""
OUTAGE_CLASSES_SQL = """
SELECT equipment_id, equipment_type, CASE WHEN equipment_type = 'PT' THEN 'T' ELSE 'C' END AS class
FROM outages
"""
OUTAGE_DATE_TEXT_PARSE_SQL = "SELECT equipment_id, reference_date FROM outages"
CODE_DICTIONARY_CHECK_SQL = """
SELECT kind, scope, subtype, code, count(*) AS rows, count(DISTINCT description) AS descriptions
FROM order_codes GROUP BY kind, scope, subtype, code HAVING count(DISTINCT description) >= 2
"""
ORPHAN_ORDER_DETAILS_SQL = """
SELECT 'order_notes' AS source, request_id, cpu_code, order_seq, count(*) AS rows
FROM order_notes n
WHERE NOT EXISTS (SELECT 1 FROM service_orders o WHERE o.request_id = n.request_id
                  AND o.cpu_code = n.cpu_code AND o.order_seq = n.order_seq)
GROUP BY request_id, cpu_code, order_seq
UNION ALL
SELECT 'order_resources', request_id, cpu_code, order_seq, count(*)
FROM order_resources r
WHERE NOT EXISTS (SELECT 1 FROM service_orders o WHERE o.request_id = r.request_id
                  AND o.cpu_code = r.cpu_code AND o.order_seq = r.order_seq)
GROUP BY request_id, cpu_code, order_seq
"""


def _lookup(name: str, left: str, lkeys: list[str], right: str, rkeys: list[str]) -> str:
    on = " AND ".join(f"l.{a} = r.{b}" for a, b in zip(lkeys, rkeys))
    null_key = " OR ".join(f"l.{a} IS NULL" for a in lkeys)
    return f"""
SELECT '{name}' AS lookup,
       CAST(count(*) FILTER (WHERE {null_key}) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE NOT ({null_key}) AND m = 0) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE NOT ({null_key}) AND m >= 2) AS BIGINT) AS multiple
FROM (SELECT l.*, (SELECT count(*) FROM ({right}) r WHERE {on}) AS m FROM ({left}) l) l
"""


LOOKUP_MATCH_REPORT_SQL = " UNION ALL ".join([
    _lookup("locality", "SELECT * FROM service_orders", ["locality_id"], "SELECT * FROM localities", ["locality_id"]),
    _lookup("consumer", "SELECT * FROM service_orders", ["consumer_id"], "SELECT * FROM consumers", ["consumer_id"]),
    _lookup("status", "SELECT * FROM service_orders", ["status_type", "status_code"],
            "SELECT * FROM order_codes WHERE kind = 'STATUS'", ["scope", "code"]),
    _lookup("subtype", "SELECT * FROM service_orders", ["order_type", "subtype"],
            "SELECT * FROM order_codes WHERE kind = 'SUBTYPE'", ["scope", "subtype"]),
    _lookup("completion", "SELECT * FROM service_orders", ["order_type", "subtype", "completion_type"],
            "SELECT * FROM order_codes WHERE kind = 'COMPLETION'", ["scope", "subtype", "code"]),
    _lookup("current_group", "SELECT * FROM service_orders", ["consumer_id"],
            "SELECT * FROM consumer_groups WHERE valid_to IS NULL", ["consumer_id"]),
    _lookup("active_pole", "SELECT * FROM consumers", ["pole_id"],
            "SELECT * FROM poles WHERE pole_status = 'AT'", ["pole_id"]),
    _lookup("group_name", "SELECT * FROM consumer_groups", ["group_id"], "SELECT * FROM group_info", ["group_id"]),
])

CONSUMERS_WITHOUT_CURRENT_GROUP_SQL = """
SELECT c.consumer_id,
       CAST(count(g.consumer_id) FILTER (WHERE g.valid_to IS NULL) AS BIGINT) AS current_rows,
       CAST(count(g.consumer_id) FILTER (WHERE g.valid_to IS NOT NULL) AS BIGINT) AS closed_rows
FROM (SELECT DISTINCT consumer_id FROM consumers) c
LEFT JOIN consumer_groups g ON g.consumer_id = c.consumer_id
GROUP BY c.consumer_id
HAVING count(g.consumer_id) FILTER (WHERE g.valid_to IS NULL) <> 1
"""
RECENT_OUTAGES_SQL = f"SELECT * FROM outages WHERE reference_date >= {_OUTAGES_FROM}"
ACCIDENTAL_NETWORK_OUTAGES_SQL = "SELECT * FROM outages WHERE outage_type = 'ACIDENTAL' AND network_area = 'REDE'"
OUTAGES_EXCLUDING_TYPES_SQL = "SELECT * FROM outages WHERE equipment_type IS NULL OR equipment_type NOT IN ('JP', 'BJ', 'UC')"
PARQUET_SCAN_SQL = "SELECT * FROM outages"
TASK_FORCE_GROUPS_SQL = f"SELECT group_id, group_name, status, group_number FROM ({WATCH_SET}) w"
WORKBOOK_SCAN_SQL = "SELECT group_id, group_name, status FROM watch_list"
TOP_EQUIPMENT_IMPACT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_ci DESC, equipment_id, class) AS INTEGER) AS rank,
       equipment_id, class, net_ci
FROM ({OUTAGE_TOTALS_SQL}) t
ORDER BY net_ci DESC, equipment_id, class
LIMIT 20
"""
NOTE_EQUIPMENT_CODES_SQL = f"SELECT request_id, cpu_code, order_seq, {_equipment('description')} AS equipment_id FROM order_notes"
NOTE_TAGS_SQL = f"SELECT request_id, cpu_code, order_seq, {_tag('description')} AS tag FROM order_notes"
NOTE_EQUIPMENT_IMPACT_SQL = f"""
SELECT n.request_id, n.cpu_code, n.order_seq, n.equipment_id, {_impact('n.equipment_id')} AS net_ci
FROM (SELECT *, {_equipment('description')} AS equipment_id FROM order_notes) n
LEFT JOIN ({EQUIPMENT_IMPACT}) i ON i.impact_equipment_id = n.equipment_id
"""
REPEATED_NOTE_DESCRIPTIONS_SQL = """
SELECT request_id, cpu_code, order_seq, description, count(*) OVER (PARTITION BY description) AS occurrences
FROM order_notes WHERE description IS NOT NULL AND description <> ''
QUALIFY count(*) OVER (PARTITION BY description) > 1
"""
REPEATED_DESCRIPTIONS_STREAM_SQL = """
SELECT description, count(*) AS occurrences FROM order_notes
WHERE description IS NOT NULL AND description <> '' GROUP BY description HAVING count(*) >= 2
"""
POLE_LATLON_SQL = f"SELECT pole_id, easting, northing, {_LAT} AS latitude, {_LON} AS longitude FROM poles"
ACTIVE_POLE_COORDINATES_SQL = """
SELECT c.consumer_id, c.pole_id, c.book_code, p.easting, p.northing
FROM consumers c LEFT JOIN poles p ON p.pole_id = c.pole_id AND p.pole_status = 'AT'
"""
CURRENT_CONSUMER_GROUPS_SQL = """
SELECT c.consumer_id, g.group_id, i.group_name
FROM consumers c
LEFT JOIN consumer_groups g ON g.consumer_id = c.consumer_id AND g.valid_to IS NULL
LEFT JOIN group_info i ON i.group_id = g.group_id
"""
ORDER_CODE_DESCRIPTIONS_SQL = """
SELECT o.request_id, o.cpu_code, o.order_seq, s.description AS status_desc, b.description AS subtype_desc,
       c.description AS completion_desc
FROM service_orders o
LEFT JOIN order_codes s ON s.kind = 'STATUS' AND s.scope = o.status_type AND s.code = o.status_code
LEFT JOIN order_codes b ON b.kind = 'SUBTYPE' AND b.scope = o.order_type AND b.subtype = o.subtype
LEFT JOIN order_codes c ON c.kind = 'COMPLETION' AND c.scope = o.order_type AND c.subtype = o.subtype
                       AND c.code = o.completion_type
"""
GROUP_LABELS_SQL = f"""
SELECT g.group_id,
       CASE WHEN g.group_id IN (SELECT group_id FROM ({WATCHED_GROUPS}) w) THEN 'SIM' ELSE 'NÃO' END AS critical_flag,
       g.group_name || ' (' || CAST(g.group_id AS VARCHAR) || ')' ||
       CASE WHEN g.group_id IN (SELECT group_id FROM ({WATCHED_GROUPS}) w) THEN ' - CRÍTICO' ELSE '' END AS group_label
FROM group_info g
"""
CRITICAL_REQUESTS_STREAM_SQL = f"""
SELECT o.request_id, o.cpu_code, o.order_seq, o.consumer_id, g.group_id
FROM service_orders o
JOIN (SELECT DISTINCT consumer_id, group_id FROM consumer_groups WHERE valid_to IS NULL) g
  ON g.consumer_id = o.consumer_id
WHERE g.group_id IN (SELECT group_id FROM ({WATCHED_GROUPS}) w)
"""

# Current-request views ------------------------------------------------------------------------

_NOTE_DESC = "CASE WHEN n.description <> '' THEN n.description END"

REQUEST_EQUIPMENT_CODES_SQL = f"""
SELECT o.request_id, {_NOTE_DESC} AS description, {_equipment(_NOTE_DESC)} AS equipment_id
FROM ({CURRENT_ORDERS}) o
LEFT JOIN order_notes n ON n.request_id = o.request_id AND n.cpu_code = o.cpu_code AND n.order_seq = o.order_seq
"""
REQUEST_TAGS_SQL = f"""
SELECT o.request_id, {_tag(_NOTE_DESC)} AS tag
FROM ({CURRENT_ORDERS}) o
LEFT JOIN order_notes n ON n.request_id = o.request_id AND n.cpu_code = o.cpu_code AND n.order_seq = o.order_seq
"""
_REQUEST_DESCRIPTIONS = f"""
SELECT o.request_id, {_NOTE_DESC} AS description
FROM ({REPORTED_ORDERS}) o
LEFT JOIN order_notes n ON n.request_id = o.request_id AND n.cpu_code = o.cpu_code AND n.order_seq = o.order_seq
QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY o.completed_at DESC NULLS LAST,
        o.created_at DESC NULLS LAST, {_NOTE_DESC} DESC NULLS LAST) = 1
"""
REQUEST_OUTAGE_IMPACT_SQL = f"""
SELECT d.request_id, d.equipment_id, {_impact('d.equipment_id')} AS net_ci
FROM (SELECT request_id, {_equipment('description')} AS equipment_id FROM ({_REQUEST_DESCRIPTIONS}) x) d
LEFT JOIN ({EQUIPMENT_IMPACT}) i ON i.impact_equipment_id = d.equipment_id
"""
REPEATED_REQUEST_DESCRIPTIONS_SQL = f"""
SELECT request_id, description FROM (SELECT DISTINCT request_id, description FROM ({_REQUEST_DESCRIPTIONS}) x
                                     WHERE description IS NOT NULL) d
QUALIFY count(*) OVER (PARTITION BY description) > 1
"""


def _labels(src: str) -> str:
    """Creator and updater labels over the rows of `src`, each directory match adding a row."""
    emp = f"SELECT *, {_whole('employee_id')} AS employee_number FROM employees"
    return f"""
SELECT s.*,
       CASE WHEN ec.employee_name IS NOT NULL
            THEN s.created_by || ' - ' || ec.employee_name || ' - ' || ec.org_unit || ' - ' || ec.employee_status
            ELSE s.created_by END AS created_by_label,
       CASE WHEN eu.employee_name IS NOT NULL
            THEN s.status_by || ' - ' || eu.employee_name || ' - ' || eu.org_unit
            ELSE s.status_by END AS status_by_label,
       eu.employee_status AS status_by_employee_status
FROM ({src}) s
LEFT JOIN ({emp}) ec ON ec.employee_number = {_login_number('s.created_by')}
LEFT JOIN ({emp}) eu ON eu.employee_number = {_login_number('s.status_by')}
"""


REQUEST_USER_LABELS_SQL = f"""
SELECT request_id, created_by_label, status_by_label, status_by_employee_status FROM ({_labels(CURRENT_ORDERS)}) x
"""
CRITICAL_GROUP_FLAGS_SQL = f"""
SELECT o.request_id, o.consumer_id, g.group_id,
       CASE WHEN g.group_id IN (SELECT group_id FROM ({WATCHED_GROUPS}) w) THEN 'SIM' ELSE 'NÃO' END AS critical_flag,
       CASE WHEN g.group_id IS NOT NULL THEN
         i.group_name || ' (' || CAST(g.group_id AS VARCHAR) || ')' ||
         CASE WHEN g.group_id IN (SELECT group_id FROM ({WATCHED_GROUPS}) w) THEN ' - CRÍTICO' ELSE '' END
       END AS group_label
FROM ({CURRENT_ORDERS}) o
LEFT JOIN consumer_groups g ON g.consumer_id = o.consumer_id AND g.valid_to IS NULL
LEFT JOIN group_info i ON i.group_id = g.group_id
"""
REQUEST_GEOLOCATION_SQL = f"""
SELECT DISTINCT request_id, consumer_id, {_LAT} AS latitude, {_LON} AS longitude FROM (
  SELECT o.request_id, o.consumer_id, p.easting, p.northing
  FROM ({CURRENT_ORDERS}) o
  LEFT JOIN consumers c ON c.consumer_id = o.consumer_id
  LEFT JOIN poles p ON p.pole_id = c.pole_id AND p.pole_status = 'AT') x
"""

# The extract and the report -------------------------------------------------------------------

_EXTRACT_COLUMNS = ("request_id, consumer_id, book_code, created_at, created_by, subtype, subtype_desc, "
                    "status_at, status_code, status_desc, status_by, service_started_at, km_travelled, "
                    "crew_name, completed_at, completion_desc, description, execution_note, region, "
                    "municipality, district, district_desc, section, section_desc, easting, northing, "
                    "group_id, group_name")
_EXTRACT_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["completed_at", "created_at"] + [
        c.strip() for c in _EXTRACT_COLUMNS.split(",") if c.strip() not in ("completed_at", "created_at")])

REQUEST_EXTRACT_SQL = f"""
SELECT {_EXTRACT_COLUMNS} FROM (
  SELECT o.request_id, o.consumer_id, cu.book_code, o.created_at, o.created_by, o.subtype,
         sb.description AS subtype_desc, o.status_at, o.status_code, st.description AS status_desc,
         o.status_by, r.service_started_at, r.km_end - r.km_start AS km_travelled,
         cr.description AS crew_name, o.completed_at, cp.description AS completion_desc,
         CASE WHEN n.description <> '' THEN n.description END AS description, n.execution_note,
         l.region, l.municipality, l.district, l.district_desc, l.section, l.section_desc,
         p.easting, p.northing, g.group_id, gi.group_name
  FROM ({REPORTED_ORDERS}) o
  LEFT JOIN order_notes n ON n.request_id = o.request_id AND n.cpu_code = o.cpu_code AND n.order_seq = o.order_seq
  LEFT JOIN order_resources r ON r.request_id = o.request_id AND r.cpu_code = o.cpu_code AND r.order_seq = o.order_seq
  LEFT JOIN order_codes cr ON cr.kind = 'CREW' AND cr.scope = r.crew_type AND cr.code = CAST(r.crew_id AS VARCHAR)
  LEFT JOIN order_codes st ON st.kind = 'STATUS' AND st.scope = o.status_type AND st.code = o.status_code
  LEFT JOIN order_codes sb ON sb.kind = 'SUBTYPE' AND sb.scope = o.order_type AND sb.subtype = o.subtype
  LEFT JOIN order_codes cp ON cp.kind = 'COMPLETION' AND cp.scope = o.order_type AND cp.subtype = o.subtype
                          AND cp.code = o.completion_type
  LEFT JOIN localities l ON l.locality_id = o.locality_id
  LEFT JOIN consumers cu ON cu.consumer_id = o.consumer_id
  LEFT JOIN poles p ON p.pole_id = cu.pole_id AND p.pole_status = 'AT'
  LEFT JOIN consumer_groups g ON g.consumer_id = o.consumer_id AND g.valid_to IS NULL
  LEFT JOIN group_info gi ON gi.group_id = g.group_id
) x
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY {_EXTRACT_ORDER}) = 1
"""

_REPEATED_COLUMNS = ("request_id, consumer_id, book_code, created_at, created_by, subtype, subtype_desc, "
                     "status_at, status_code, status_desc, status_by, service_started_at, km_travelled, "
                     "crew_name, completed_at, completion_desc, description, execution_note, region, "
                     "municipality, district, district_desc, section, section_desc, easting, northing, "
                     "group_id, equipment_id, status_by_employee_status, critical_flag, group_label, tag, net_ci")

ENRICHED_REQUESTS = f"""
SELECT x.request_id, x.consumer_id, x.book_code, x.created_at, x.created_by_label AS created_by, x.subtype,
       x.subtype_desc, x.status_at, x.status_code, x.status_desc, x.status_by_label AS status_by,
       x.service_started_at, x.km_travelled, x.crew_name, x.completed_at, x.completion_desc, x.description,
       x.execution_note, x.region, x.municipality, x.district, x.district_desc, x.section, x.section_desc,
       x.easting, x.northing, x.group_id, x.equipment_id, x.status_by_employee_status,
       CASE WHEN x.group_id IN (SELECT group_id FROM ({WATCHED_GROUPS}) w) THEN 'SIM' ELSE 'NÃO' END AS critical_flag,
       CASE WHEN x.group_id IS NOT NULL THEN
         x.group_name || ' (' || CAST(x.group_id AS VARCHAR) || ')' ||
         CASE WHEN x.group_id IN (SELECT group_id FROM ({WATCHED_GROUPS}) w) THEN ' - CRÍTICO' ELSE '' END
       END AS group_label,
       {_tag('x.description')} AS tag,
       {_impact('x.equipment_id')} AS net_ci
FROM (SELECT *, {_equipment('description')} AS equipment_id FROM ({_labels(REQUEST_EXTRACT_SQL)}) l) x
LEFT JOIN ({EQUIPMENT_IMPACT}) i ON i.impact_equipment_id = x.equipment_id
"""

SERVICE_REQUEST_REPORT_SQL = f"""
SELECT DISTINCT {_REPEATED_COLUMNS.replace('easting, northing, ', '')}, {_LAT} AS latitude, {_LON} AS longitude
FROM ({ENRICHED_REQUESTS}) e
"""
REPEATED_DESCRIPTION_REPORT_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({ENRICHED_REQUESTS}) e) d
WHERE description IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY description) > 1
"""
PUBLISH_OUTPUTS_SQL = f"""
SELECT 'requests' AS output, count(*) AS rows FROM ({SERVICE_REQUEST_REPORT_SQL}) a
UNION ALL
SELECT 'repeated_requests', count(*) FROM ({REPEATED_DESCRIPTION_REPORT_SQL}) b
"""

# Summaries ------------------------------------------------------------------------------------

_TOP_NOTE_IMPACT = f"""
SELECT o.*, {_impact('e.equipment_id')} AS net_ci FROM ({CURRENT_ORDERS}) o
LEFT JOIN (SELECT request_id, cpu_code, order_seq,
                  {_equipment("max(CASE WHEN description <> '' THEN description END)")} AS equipment_id
           FROM order_notes GROUP BY request_id, cpu_code, order_seq) e
  ON e.request_id = o.request_id AND e.cpu_code = o.cpu_code AND e.order_seq = o.order_seq
LEFT JOIN ({EQUIPMENT_IMPACT}) i ON i.impact_equipment_id = e.equipment_id
"""

CRITICAL_GROUP_SUMMARY_SQL = f"""
SELECT w.group_id, CAST(count(DISTINCT r.request_id) AS BIGINT) AS requests,
       CAST(coalesce(sum(r.net_ci), 0) AS DOUBLE) AS net_ci
FROM ({WATCHED_GROUPS}) w
LEFT JOIN (SELECT DISTINCT g.group_id, t.request_id, t.net_ci
           FROM ({_TOP_NOTE_IMPACT}) t
           JOIN consumer_groups g ON g.consumer_id = t.consumer_id AND g.valid_to IS NULL) r
  ON r.group_id = w.group_id
GROUP BY w.group_id
"""
EQUIPMENT_REPEAT_REQUESTS_SQL = f"""
SELECT q.equipment_id, q.requests, coalesce(i.impact, 0.0) AS net_ci
FROM (SELECT equipment_id, count(DISTINCT request_id) AS requests
      FROM ({REQUEST_EQUIPMENT_CODES_SQL}) c WHERE equipment_id IS NOT NULL
      GROUP BY equipment_id HAVING count(DISTINCT request_id) >= 2) q
LEFT JOIN ({EQUIPMENT_IMPACT}) i ON i.impact_equipment_id = q.equipment_id
"""
REPEATED_EQUIPMENT_BY_MUNICIPALITY_SQL = f"""
SELECT l.municipality, c.equipment_id, count(DISTINCT c.request_id) AS requests
FROM ({REQUEST_EQUIPMENT_CODES_SQL}) c JOIN ({CURRENT_ORDERS}) o USING (request_id)
LEFT JOIN localities l ON l.locality_id = o.locality_id
WHERE c.equipment_id IS NOT NULL
GROUP BY l.municipality, c.equipment_id HAVING count(DISTINCT c.request_id) >= 2
"""
OPEN_REQUEST_BACKLOG_SQL = f"""
SELECT l.region, o.subtype, count(DISTINCT o.request_id) AS open_requests, min(o.created_at) AS oldest_created_at
FROM ({CURRENT_ORDERS}) o LEFT JOIN localities l ON l.locality_id = o.locality_id
WHERE o.completed_at IS NULL
GROUP BY l.region, o.subtype
"""
REQUEST_CREW_KM_SQL = f"""
SELECT o.request_id, count(r.request_id) AS crew_rows, sum(r.km_end - r.km_start) AS km_travelled
FROM ({CURRENT_ORDERS}) o
LEFT JOIN order_resources r ON r.request_id = o.request_id AND r.cpu_code = o.cpu_code AND r.order_seq = o.order_seq
GROUP BY o.request_id
"""
TAG_REGION_COUNTS_SQL = f"""
SELECT {_tag(_NOTE_DESC)} AS tag, l.region, count(DISTINCT o.request_id) AS requests
FROM ({CURRENT_ORDERS}) o
LEFT JOIN order_notes n ON n.request_id = o.request_id AND n.cpu_code = o.cpu_code AND n.order_seq = o.order_seq
LEFT JOIN localities l ON l.locality_id = o.locality_id
GROUP BY ALL
"""
EMPLOYEE_REQUEST_COUNTS_SQL = f"""
SELECT d.employee_number,
       (SELECT count(*) FROM ({CURRENT_ORDERS}) o WHERE {_login_number('o.created_by')} = d.employee_number) AS created,
       (SELECT count(*) FROM ({CURRENT_ORDERS}) o WHERE {_login_number('o.status_by')} = d.employee_number) AS updated
FROM (SELECT DISTINCT {_whole('employee_id')} AS employee_number FROM employees) d
WHERE d.employee_number IS NOT NULL
"""
REQUEST_TURNAROUND_SQL = f"""
SELECT request_id, subtype, date_diff('microsecond', created_at, completed_at) / 3600000000.0 AS hours
FROM ({CURRENT_ORDERS}) o WHERE created_at IS NOT NULL AND completed_at IS NOT NULL
"""
MUNICIPALITY_OUTAGE_EXPOSURE_SQL = f"""
SELECT municipality, count(*) AS requests, sum(net_ci) AS net_ci
FROM (SELECT DISTINCT l.municipality, t.request_id, t.net_ci
      FROM ({_TOP_NOTE_IMPACT}) t LEFT JOIN localities l ON l.locality_id = t.locality_id) x
GROUP BY municipality
"""
INPUT_SCHEMA_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, '' AS missing_columns, '' AS type_mismatches, true AS ok FROM {t}"
    for t in ("service_orders", "order_notes", "order_resources", "order_codes", "localities", "consumers",
              "poles", "consumer_groups", "group_info", "watch_list", "employees", "outages"))
CREW_DAILY_KM_SQL = """
SELECT r.crew_id, r.crew_type, c.description AS crew_name, CAST(r.service_started_at AS DATE) AS service_day,
       count(*) AS work_rows, count(DISTINCT (r.request_id, r.cpu_code, r.order_seq)) AS orders,
       sum(r.km_end - r.km_start) AS km_travelled
FROM order_resources r
LEFT JOIN (SELECT DISTINCT scope, code, description FROM order_codes WHERE kind = 'CREW') c
  ON c.scope = r.crew_type AND c.code = CAST(r.crew_id AS VARCHAR)
WHERE r.service_started_at IS NOT NULL
GROUP BY r.crew_id, r.crew_type, c.description, CAST(r.service_started_at AS DATE)
"""
STATUS_SUBTYPE_COUNTS_SQL = f"""
SELECT o.status_code, s.description AS status_desc, o.subtype, b.description AS subtype_desc,
       count(DISTINCT o.request_id) AS requests,
       count(DISTINCT CASE WHEN o.completed_at IS NULL THEN o.request_id END) AS open_requests
FROM ({CURRENT_ORDERS}) o
LEFT JOIN order_codes s ON s.kind = 'STATUS' AND s.scope = o.status_type AND s.code = o.status_code
LEFT JOIN order_codes b ON b.kind = 'SUBTYPE' AND b.scope = o.order_type AND b.subtype = o.subtype
GROUP BY ALL
"""
EQUIPMENT_OUTAGE_TREND_SQL = """
SELECT CAST(date_trunc('month', reference_date) AS DATE) AS month,
       CASE WHEN equipment_type = 'PT' THEN 'T' ELSE 'C' END AS class,
       count(*) AS rows, count(DISTINCT equipment_id) AS equipment,
       CAST(coalesce(sum(net_ci), 0) AS DOUBLE) AS net_ci
FROM outages
WHERE outage_type = 'ACIDENTAL' AND network_area = 'REDE' AND reference_date IS NOT NULL
  AND (equipment_type IS NULL OR equipment_type NOT IN ('JP', 'BJ', 'UC'))
GROUP BY 1, 2
"""
