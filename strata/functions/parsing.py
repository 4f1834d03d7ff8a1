"""Tolerant parsers for the text dates and times found in landed files.

Every parser returns NULL for text it does not recognise, never an error,
so a bad value in one row cannot fail a job under ANSI mode. A regular
expression gates each format first, because Spark's own casts accept more
shapes than the formats the sources promise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time: date, 'T' or one space, time with an optional
# fraction of up to six digits, and an optional trailing 'Z' (UTC).
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?\z"

# Month/day/year with one- or two-digit month and day and a four-digit year.
MONTH_DAY_YEAR_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}\z"

# Trip times: 'M/d/yy H:mm' (24-hour) or 'MM/dd/yyyy hh:mm:ss a' (12-hour).
TRIP_SHORT_PATTERN = r"^\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}\z"
TRIP_LONG_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_local_timestamp(c: str | Column) -> Column:
    """ISO local date-time text → TIMESTAMP in the (UTC) session zone.

    Invalid calendar values such as day 00 give NULL.
    """
    s = _col(c)
    # Once the layout is checked, Spark's cast reads both separators, the
    # fraction and the trailing 'Z' (UTC) itself.
    return F.when(s.rlike(ISO_LOCAL_PATTERN), s.try_cast("timestamp"))


def parse_month_day_year(c: str | Column) -> Column:
    """'M/d/yyyy' text → DATE; anything else gives NULL."""
    s = _col(c)
    return F.when(s.rlike(MONTH_DAY_YEAR_PATTERN),
                  F.try_to_date(s, "M/d/yyyy"))


def parse_trip_time(c: str | Column) -> Column:
    """Trip time text → TIMESTAMP, trying the short 24-hour form first.

    Two-digit years mean 20yy.
    """
    s = _col(c)
    return F.coalesce(
        F.when(s.rlike(TRIP_SHORT_PATTERN), F.try_to_timestamp(s, F.lit("M/d/yy H:mm"))),
        F.when(s.rlike(TRIP_LONG_PATTERN), F.try_to_timestamp(s, F.lit("MM/dd/yyyy hh:mm:ss a"))),
    )
