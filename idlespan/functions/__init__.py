"""Column expressions: dates, quarter labels and strict text parsing."""

from idlespan.functions.dates import (
    CLOSED,
    END_DATE,
    OPEN,
    STATUSES,
    as_date,
    days_between,
    quarter_label,
    quarter_start,
    utc_date,
    wall_clock_micros,
)
from idlespan.functions.text import (
    digits_to_long,
    iso_date,
    signed_digits_to_long,
    stripped,
)

__all__ = [
    "CLOSED",
    "END_DATE",
    "OPEN",
    "STATUSES",
    "as_date",
    "days_between",
    "digits_to_long",
    "iso_date",
    "quarter_label",
    "quarter_start",
    "signed_digits_to_long",
    "stripped",
    "utc_date",
    "wall_clock_micros",
]
