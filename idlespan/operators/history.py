"""Open/closed histories built from activity days.

``status_history`` is the type 2 dimension: per entity, alternating ``open`` and
``closed`` periods that are inclusive, contiguous and end on ``9999-12-31`` for the
current one. It needs a single window pass over the distinct days of each entity:

1. look back to the previous day;
2. keep the days that start an open period (the first day, and every day that ends a
   gap of at least the threshold);
3. on those rows, the previous day of the next start is where this open period ends;
4. emit the open period and, before it, the closed period that fills the gap.

Both windows share one partitioning and one sort, so the plan has one shuffle of the
distinct days and no aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlespan.functions.dates import CLOSED, END_DATE, OPEN, days_between
from idlespan.operators.gaps import check_threshold, day_window, is_gap, keys_of, with_previous_day

def status_history(
    days: DataFrame,
    keys: str | Sequence[str],
    day_col: str = "activity_date",
    min_gap_days: int = 30,
    end_date: dt.date = END_DATE,
    as_of: dt.date | None = None,
    with_last_day: bool = False,
    ignore_later: bool = True,
) -> DataFrame:
    """The open/closed type 2 dimension of each entity: ``keys, status, valid_from, valid_to``.

    ``days`` must hold distinct ``(keys, day)`` pairs (see ``trading_days``). The history
    starts open on the first day; two consecutive days ``a < b`` with ``b - a >=
    min_gap_days`` close the entity from ``a + 1`` to ``b - 1`` and reopen it on ``b``. An
    entity with ``g`` gaps has ``2g + 1`` rows.

    By default the last period stays open until ``end_date``, whatever the final silence.
    With ``as_of``, days after it are ignored unless ``ignore_later`` is off, and an entity whose last day ``d`` has
    ``as_of - d >= min_gap_days`` is closed from ``d + 1`` until ``end_date``.

    With ``with_last_day`` a ``last_day`` column holds the entity's last activity day on its
    current (last) period and NULL on the others; maintained tables use it to extend a
    history from new days without reading the old ones.
    """
    check_threshold(min_gap_days)
    ks = keys_of(keys)
    end = F.lit(end_date)
    if as_of is not None and ignore_later:
        days = days.where(F.col(day_col) <= F.lit(as_of))
    if as_of is not None or with_last_day:
        days = days.withColumn("_last_day", F.max(day_col).over(Window.partitionBy(*ks)))
    gapped = with_previous_day(days, ks, day_col)
    starts = gapped.where(F.col("prev_date").isNull() | is_gap(F.col("gap_days"), min_gap_days))
    w = day_window(ks, day_col)
    starts = starts.withColumn("_open_until", F.lead("prev_date").over(w)).withColumn(
        "_is_last", F.lead(day_col).over(w).isNull())
    open_until = F.col("_open_until")
    is_last = F.col("_is_last")

    no_day = F.lit(None).cast("date")

    def period(status: str, valid_from, valid_to, last_day=no_day):
        fields = [F.lit(status).alias("status"), valid_from.alias("valid_from"), valid_to.alias("valid_to")]
        if with_last_day:
            fields.append(last_day.alias("last_day"))
        return F.struct(*fields)

    closed_before = F.when(
        F.col("prev_date").isNotNull(),
        period(CLOSED, F.date_add("prev_date", 1), F.date_sub(day_col, 1)),
    )
    if as_of is None:
        open_to = F.coalesce(open_until, end)
        closed_after = F.lit(None)
        open_last_day = F.when(is_last, F.col("_last_day")) if with_last_day else no_day
    else:
        silent = is_last & (days_between(F.lit(as_of), "_last_day") >= F.lit(min_gap_days))
        open_to = F.coalesce(open_until, F.when(silent, F.col("_last_day")).otherwise(end))
        closed_after = F.when(silent, period(CLOSED, F.date_add("_last_day", 1), end, F.col("_last_day")))
        open_last_day = F.when(is_last & ~silent, F.col("_last_day"))
    open_period = period(OPEN, F.col(day_col), open_to, open_last_day)
    periods = F.filter(F.array(closed_before, open_period, closed_after), lambda p: p.isNotNull())
    return starts.select(*ks, F.inline(periods))


def observed_status_spans(
    days: DataFrame,
    keys: str | Sequence[str],
    day_col: str = "activity_date",
    min_gap_days: int = 30,
    end_date: dt.date = END_DATE,
) -> DataFrame:
    """The history as seen only on activity days: ``keys, status, valid_from, valid_to``.

    Each distinct day is ``closed`` when it comes at least ``min_gap_days`` after the
    previous day, else ``open`` (the first day is open). Each maximal run of days with one
    label gives a row from the run's first to its last day; the entity's last run ends on
    ``end_date``. Unlike ``status_history`` the rows need not be contiguous.
    """
    check_threshold(min_gap_days)
    ks = keys_of(keys)
    w = day_window(ks, day_col)
    labelled = with_previous_day(days, ks, day_col).withColumn(
        "status", F.when(is_gap(F.col("gap_days"), min_gap_days), F.lit(CLOSED)).otherwise(F.lit(OPEN)))
    changed = F.coalesce(F.lag("status").over(w) != F.col("status"), F.lit(True))
    run_starts = labelled.withColumn("_changed", changed).where("_changed")
    run_end = F.coalesce(F.lead("prev_date").over(w), F.lit(end_date))
    return run_starts.select(*ks, "status", F.col(day_col).alias("valid_from"), run_end.alias("valid_to"))


def trading_spans(
    days: DataFrame,
    keys: str | Sequence[str],
    day_col: str = "activity_date",
    min_gap_days: int = 30,
) -> DataFrame:
    """Runs of activity days without a gap of ``min_gap_days`` or more.

    Returns ``keys, span_start, span_end, n_days``: the first and last day of each run and
    its number of distinct days. The last run ends on the last day, not on an open end.
    """
    check_threshold(min_gap_days)
    ks = keys_of(keys)
    w = day_window(ks, day_col)
    starts = F.when(F.col("prev_date").isNull() | is_gap(F.col("gap_days"), min_gap_days), 1).otherwise(0)
    numbered = with_previous_day(days, ks, day_col).withColumn("_span", F.sum(starts).over(w))
    return (
        numbered.groupBy(*ks, "_span")
        .agg(
            F.min(day_col).alias("span_start"),
            F.max(day_col).alias("span_end"),
            F.count(F.lit(1)).alias("n_days"),
        )
        .drop("_span")
    )


def status_changes(history: DataFrame, keys: str | Sequence[str], end_date: dt.date = END_DATE) -> DataFrame:
    """Each change of status as an event: ``keys, change_date, change``.

    A closed period gives a ``closed`` event on its first day and, unless it is still
    current, a ``reopened`` event on the day after its last. Works on any history whose
    closed periods sit between open ones, as those of ``status_history`` do.
    """
    ks = keys_of(keys)
    closing = F.struct(F.col("valid_from").alias("change_date"), F.lit("closed").alias("change"))
    reopening = F.when(
        F.col("valid_to") < F.lit(end_date),
        F.struct(F.date_add("valid_to", 1).alias("change_date"), F.lit("reopened").alias("change")))
    return history.where(F.col("status") == F.lit(CLOSED)).select(
        *ks, F.inline(F.filter(F.array(closing, reopening), lambda e: e.isNotNull())))
