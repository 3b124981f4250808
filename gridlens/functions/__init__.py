"""Column → Column building blocks, all built-in Spark expressions (no Python UDFs)."""

from gridlens.functions.geo import add_latlon, utm_to_latlon
from gridlens.functions.text import (
    classify_keywords,
    concat_label,
    extract_code,
    has_prefix,
    login_number,
    strip_whitespace,
)
from gridlens.functions.time import days_before, parse_year_first, ts_literal

__all__ = [
    "add_latlon",
    "classify_keywords",
    "concat_label",
    "days_before",
    "extract_code",
    "has_prefix",
    "login_number",
    "parse_year_first",
    "strip_whitespace",
    "ts_literal",
    "utm_to_latlon",
]
