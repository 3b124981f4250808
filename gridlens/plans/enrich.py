"""Enrichment of the extract: equipment code, user labels, critical groups, tags, coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT_CONFIG, ReportConfig
from gridlens.functions.geo import add_latlon
from gridlens.functions.numbers import to_whole_number
from gridlens.functions.text import (
    classify_keywords,
    concat_label,
    extract_code,
    login_number,
    strip_whitespace,
)
from gridlens.operators.joins import membership_flag


def tag_equipment(df: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, text: str = "description",
                  out: str = "equipment_id") -> DataFrame:
    """Add the equipment code named in the text (leftmost match; null if none)."""
    return df.withColumn(out, extract_code(F.col(text), cfg.equipment_pattern))


def directory_numbers(employees: DataFrame) -> DataFrame:
    """Directory rows keyed by employee number, read leniently from the id text."""
    return employees.withColumn("employee_number", to_whole_number(F.col("employee_id")))


def _label_role(df: DataFrame, directory: DataFrame, login_col: str, with_status: bool,
                cfg: ReportConfig, status_out: str | None) -> DataFrame:
    d = directory.select(
        F.col("employee_number").alias("__emp_number"),
        F.col("employee_name").alias("__emp_name"),
        F.col("org_unit").alias("__emp_unit"),
        F.col("employee_status").alias("__emp_status"),
    ).where(F.col("__emp_number").isNotNull())
    keyed = df.withColumn("__login_number", login_number(F.col(login_col), cfg.login_prefixes))
    joined = keyed.join(d, keyed["__login_number"] == d["__emp_number"], "left")
    parts = [F.col(login_col), " - ", F.col("__emp_name"), " - ", F.col("__emp_unit")]
    if with_status:
        parts += [" - ", F.col("__emp_status")]
    label = F.when(F.col("__emp_name").isNotNull(), concat_label(*parts)).otherwise(F.col(login_col))
    out = joined.withColumn(login_col, label)
    if status_out:
        out = out.withColumn(status_out, F.col("__emp_status"))
    return out.drop("__login_number", "__emp_number", "__emp_name", "__emp_unit", "__emp_status")


def label_users(df: DataFrame, employees: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                creator: str = "created_by", updater: str = "status_by",
                status_out: str = "status_by_employee_status") -> DataFrame:
    """Relabel creator and updater logins with name, unit (and, for the creator, status).

    The creator becomes 'login - name - unit - status', the updater 'login - name - unit'; a null
    unit or status makes the label null; a login with no named directory match stays unchanged.
    Each directory match adds a row. The updater's directory status is kept as `status_out`.
    The directory is small and is broadcast by the planner when its size allows.
    """
    directory = directory_numbers(employees)
    out = _label_role(df, directory, creator, True, cfg, None)
    return _label_role(out, directory, updater, False, cfg, status_out)


def watch_set(watch_list: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Watch-list rows marked for the task force, with their group id read as a number."""
    status = F.lower(strip_whitespace(F.col("status")))
    return watch_list.where(status == cfg.task_force_status).withColumn(
        "group_number", to_whole_number(F.col("group_id"))
    )


def group_flag_and_label(df: DataFrame, watch: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG,
                         group_col: str = "group_id", name_col: str = "group_name") -> DataFrame:
    """Add `critical_flag` (yes/no) and `group_label` 'name (id)' plus the critical suffix.

    The label is null when the group id or name is null; a null id is never critical.
    """
    flagged = membership_flag(df, group_col, watch, "group_number", "__critical")
    flag = F.when(F.col("__critical"), F.lit(cfg.flag_yes)).otherwise(F.lit(cfg.flag_no))
    base = concat_label(F.col(name_col), " (", F.col(group_col), ")")
    label = F.when(F.col("__critical"), F.concat(base, F.lit(cfg.critical_suffix))).otherwise(base)
    return (flagged.withColumn("critical_flag", flag)
            .withColumn("group_label", F.when(F.col(group_col).isNotNull(), label))
            .drop("__critical"))


def flag_critical_groups(df: DataFrame, watch_list: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Critical flag and label from the task-force watch set; the group name column is dropped."""
    return group_flag_and_label(df, watch_set(watch_list, cfg), cfg).drop("group_name")


def classify_requests(df: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, text: str = "description",
                      out: str = "tag") -> DataFrame:
    """Add the keyword tag of the text; null or empty text gets the default tag."""
    return df.withColumn(out, classify_keywords(F.col(text), cfg.tag_rules, cfg.tag_default))


def geolocate(df: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, easting: str = "easting",
              northing: str = "northing") -> DataFrame:
    """Replace UTM coordinates with latitude and longitude; null coordinates give null."""
    return add_latlon(df, easting, northing, cfg.utm_zone, cfg.utm_south).drop(easting, northing)
