"""DataFrame-to-DataFrame operators over activity logs and histories.

Every operator is lazy, takes its key columns as arguments and composes with
``DataFrame.transform``.
"""

from idlespan.operators.calendars import calendar_days, calendar_text, merge_calendars, n_active_days, year_calendars
from idlespan.operators.counts import (
    closures_per_entity,
    count_by_status,
    count_entities_with_gap,
    count_ever_in_status,
    entities_with_gap,
    estimate_entities_with_gap,
)
from idlespan.operators.gaps import (
    activity_gaps,
    inactive_periods,
    status_timeline,
    with_previous_day,
)
from idlespan.operators.history import observed_status_spans, status_changes, status_history, trading_spans
from idlespan.operators.overlaps import common_days, covered_days, overlapping, overlaps_of_disjoint
from idlespan.operators.runs import collapse_runs, status_runs
from idlespan.operators.temporal import (
    count_in_status_at,
    counts_over_time,
    day_span,
    quarter_calendar,
    quarter_starts,
    status_as_of,
)

__all__ = [
    "activity_gaps",
    "calendar_days",
    "calendar_text",
    "closures_per_entity",
    "collapse_runs",
    "common_days",
    "count_by_status",
    "count_entities_with_gap",
    "count_ever_in_status",
    "count_in_status_at",
    "counts_over_time",
    "covered_days",
    "day_span",
    "entities_with_gap",
    "estimate_entities_with_gap",
    "inactive_periods",
    "merge_calendars",
    "n_active_days",
    "observed_status_spans",
    "overlapping",
    "overlaps_of_disjoint",
    "quarter_calendar",
    "quarter_starts",
    "status_as_of",
    "status_changes",
    "status_history",
    "status_runs",
    "status_timeline",
    "trading_spans",
    "with_previous_day",
    "year_calendars",
]
