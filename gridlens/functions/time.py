"""Timestamp literals, look-back bounds and year-first date text."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: datetime) -> Column:
    """A timestamp-without-time-zone literal; constant-folded, so filters on it reach the scan."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def days_before(as_of: datetime, days: int) -> Column:
    """`as_of` minus `days` days, keeping the time of day."""
    return ts_literal(as_of - timedelta(days=days))


def parse_year_first(col: Column) -> Column:
    """Parse year-first date text into a timestamp without time zone.

    Accepts 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DD' and the same with '/' between date parts;
    timestamps pass through unchanged and null stays null. Any other non-null text makes the job
    fail instead of turning silently into null.
    """
    text = col.cast("string")
    known = text.rlike(r"^\s*[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?\s*$")
    dashed = F.regexp_replace(text, r"^\s*([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", "$1-$2-$3")
    parsed = dashed.try_cast("timestamp_ntz")
    failure = F.raise_error(F.concat(F.lit("unparsable date text: "), text))
    return F.when(text.isNotNull() & (parsed.isNull() | ~known), failure).otherwise(parsed)


def micros(value: Column) -> Column:
    """Microseconds of a timestamp without time zone since 1970, as the clock on the wall counts them."""
    return F.timestamp_diff("MICROSECOND", ts_literal(datetime(1970, 1, 1)), value)

