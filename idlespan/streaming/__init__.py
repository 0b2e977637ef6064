"""Maintained tables: kept current by Structured Streaming or by explicit loads."""

from idlespan.streaming.activity_stream import (
    daily_summary_days,
    maintain,
    payment_days_of,
    read_stream,
    run_spans_stream,
    run_status_stream,
    spans_refresh,
    status_refresh,
)
from idlespan.streaming.maintained import (
    current_dimension,
    current_spans,
    ever_closed_total,
    refresh_spans,
    refresh_status,
)

__all__ = [
    "current_dimension",
    "current_spans",
    "daily_summary_days",
    "ever_closed_total",
    "maintain",
    "payment_days_of",
    "read_stream",
    "refresh_spans",
    "refresh_status",
    "run_spans_stream",
    "run_status_stream",
    "spans_refresh",
    "status_refresh",
]
