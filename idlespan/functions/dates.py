"""Date expressions shared by the operators.

Everything here builds a ``Column`` from built-in Spark functions, so it stays inside
whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The open end of a current period in a type 2 dimension.
END_DATE = dt.date(9999, 12, 31)

# Status labels of the open/closed history.
OPEN = "open"
CLOSED = "closed"
STATUSES = (OPEN, CLOSED)


def as_date(col: str | Column) -> Column:
    """The calendar date of a date, timestamp or ISO text column.

    ``timestamp_ntz`` values keep their wall-clock date. Zoned timestamps are read in
    the session time zone, so pin ``spark.sql.session.timeZone`` when the input has them.
    """
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def utc_date(col: str | Column) -> Column:
    """The calendar date of a zoned timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col) if isinstance(col, str) else col) / 86_400).cast("int"))


def wall_clock_micros(col: str | Column) -> Column:
    """Microseconds from 1970 to a ``timestamp_ntz`` as it is written, without any time zone's summer-time shifts."""
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.unix_date(F.to_date(c)).cast("bigint") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def quarter_start(col: str | Column) -> Column:
    """First day of the calendar quarter holding a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "quarter")


def quarter_label(col: str | Column) -> Column:
    """Label of the quarter holding a date, such as ``Q3 2021``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_string("Q%d %04d", F.quarter(c), F.year(c))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (an ``int``)."""
    return F.datediff(F.col(later) if isinstance(later, str) else later,
                      F.col(earlier) if isinstance(earlier, str) else earlier)
