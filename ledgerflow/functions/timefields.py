"""Time fields computed in UTC whatever the session time zone is.

``hour()``, ``to_date()`` and ``date_format()`` render a timestamp in the session time zone. The
monitoring rules are defined on UTC wall-clock time, so these helpers work on epoch microseconds
instead; they stay plain arithmetic inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_hour(col) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day_number(col) -> Column:
    """Days since 1970-01-01 in UTC."""
    return F.floor(F.unix_micros(_c(col)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(col) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(utc_day_number(col))


def utc_month_text(col) -> Column:
    """``yyyy-MM`` of the UTC date."""
    return F.date_format(utc_date(col), "yyyy-MM")


def utc_yyyymm(col) -> Column:
    """``yyyyMM`` of the UTC date."""
    return F.date_format(utc_date(col), "yyyyMM")


def utc_midnight(col) -> Column:
    """Start of the UTC day holding the timestamp."""
    return F.timestamp_micros(utc_day_number(col).cast("long") * F.lit(MICROS_PER_DAY))


def parse_utc_text(col, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text as a UTC time; null when it does not match ``pattern``."""
    return F.try_to_timestamp(F.concat(_c(col), F.lit(" +0000")), F.lit(pattern + " Z"))


def local_wallclock(col, tz: str) -> Column:
    """Wall-clock time in ``tz`` as a zone-free timestamp (for local date and hour folders)."""
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _c(col).cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
