"""Strict parsing of text cells into keys, dates and counts.

Files sent by people carry padded cells, full-width digits, letters that look like
digits and impossible dates. These expressions accept exactly the clean forms and give
NULL for everything else, without raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed from both ends of a cell.
_EDGE_SPACE = r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$"
# A cell that is only ASCII digits.
_DIGITS = r"^[0-9]+$"
# An optional minus sign followed by ASCII digits.
_SIGNED_DIGITS = r"^-?[0-9]+$"
# An ISO date, optionally followed by a space and a clock time.
_ISO_DATE_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def stripped(col: str | Column) -> Column:
    """The cell without surrounding ASCII white space; NULL stays NULL."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def digits_to_long(col: str | Column) -> Column:
    """The integer value of an all-digit cell (leading zeros allowed), else NULL.

    Values too large for a ``bigint`` also give NULL.
    """
    s = stripped(col)
    return F.when(s.rlike(_DIGITS), s.try_cast("bigint"))


def signed_digits_to_long(col: str | Column) -> Column:
    """The integer value of ``-?[0-9]+`` after stripping, else NULL (``1,234`` and ``n/a`` too)."""
    s = stripped(col)
    return F.when(s.rlike(_SIGNED_DIGITS), s.try_cast("bigint"))


def iso_date(col: str | Column) -> Column:
    """The date of a ``YYYY-MM-DD`` cell, with an optional trailing `` HH:MM[:SS]`` dropped.

    Impossible dates such as ``2021-02-31`` and other layouts such as ``DD/MM/YYYY`` give NULL.
    """
    s = stripped(col)
    day_text = F.regexp_extract(s, _ISO_DATE_TIME, 1)
    return F.when(s.rlike(_ISO_DATE_TIME), day_text.try_cast("date"))
