"""Gaps between activity days, the closures they imply, and the status timeline.

All window operators here partition by the entity key and order by day. Their input has one
row per entity and distinct day, whose number per entity is bounded by the days in the log's
span, so a hot entity never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlespan.functions.dates import CLOSED, OPEN, days_between


# Largest number of copies one generated array holds when repeated rows are expanded.
EXPANSION_CHUNK = 1024


def keys_of(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def check_threshold(min_gap_days: int) -> None:
    """A threshold below 2 would make closures with no idle day."""
    if min_gap_days < 2:
        raise ValueError(f"min_gap_days must be at least 2, got {min_gap_days}")


def day_window(keys: Sequence[str], day_col: str):
    return Window.partitionBy(*keys).orderBy(day_col)


def is_gap(gap_days: Column, min_gap_days: int) -> Column:
    """True when two consecutive days lie at least ``min_gap_days`` apart.

    A difference of exactly the threshold qualifies, so the default of 30 closes after 29
    idle days. A NULL gap (an entity's first day) is never a gap.
    """
    return F.coalesce(gap_days >= F.lit(min_gap_days), F.lit(False))


def with_previous_day(days: DataFrame, keys: str | Sequence[str], day_col: str = "activity_date") -> DataFrame:
    """Add ``prev_date`` and ``gap_days`` to distinct ``(keys, day)`` pairs.

    Both are NULL on an entity's first day.
    """
    ks = keys_of(keys)
    prev = F.lag(day_col).over(day_window(ks, day_col))
    return days.withColumn("prev_date", prev).withColumn("gap_days", days_between(day_col, "prev_date"))


def activity_gaps(log: DataFrame, keys: str | Sequence[str], day_col: str = "activity_date") -> DataFrame:
    """Every activity row with its entity's previous activity date and the days since it.

    Rows keep their multiplicity: a day reported ``m`` times gives one row that looks back
    to the previous distinct day and ``m - 1`` rows with a gap of 0.

    Repeated rows are first counted per entity and day, partly before the shuffle, so the window
    sees one row per distinct day. A day's count then expands back into its rows in chunks of at
    most ``EXPANSION_CHUNK``, and chunks are spread over tasks, so neither a hot entity nor a
    hot day produces its output in one task.
    """
    ks = keys_of(keys)
    counted = log.groupBy(*ks, day_col).agg(F.count(F.lit(1)).alias("_n"))
    n_chunks = F.ceil(F.col("_n") / EXPANSION_CHUNK)
    chunk_size = F.least(F.lit(EXPANSION_CHUNK), F.col("_n") - F.col("_chunk") * EXPANSION_CHUNK)
    # A fixed partition count: adaptive execution would otherwise merge these small rows
    # into few tasks by their shuffle size, not by the many rows each one expands into.
    spread = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Only the very first copy of a day looks back to the previous day; the others repeat it.
    first_copy = (F.col("_chunk") == 0) & (F.col("_copy") == 1)
    return (
        with_previous_day(counted, ks, day_col)
        .select(*ks, day_col, "prev_date", "_n", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("_chunk"))
        .repartition(spread, *ks, day_col, "_chunk")
        .select(*ks, day_col, "prev_date", "_chunk", F.explode(F.sequence(F.lit(1).cast("long"), chunk_size)).alias("_copy"))
        .select(*ks, day_col, F.when(first_copy, F.col("prev_date")).otherwise(F.col(day_col)).alias("prev_date"))
        .withColumn("gap_days", days_between(day_col, "prev_date"))
    )


def inactive_periods(
    days: DataFrame,
    keys: str | Sequence[str],
    day_col: str = "activity_date",
    min_gap_days: int = 30,
) -> DataFrame:
    """One row per closure: the idle days strictly between two activity days at least
    ``min_gap_days`` apart, as ``keys, inactive_from, inactive_to``.

    ``days`` must hold distinct ``(keys, day)`` pairs. Silence after an entity's last day
    gives no row, because nothing ends it.
    """
    check_threshold(min_gap_days)
    ks = keys_of(keys)
    return (
        with_previous_day(days, ks, day_col)
        .where(is_gap(F.col("gap_days"), min_gap_days))
        .select(
            *ks,
            F.date_add("prev_date", 1).alias("inactive_from"),
            F.date_sub(day_col, 1).alias("inactive_to"),
        )
    )


def _timeline_rows(gapped: DataFrame, ks: list[str], day_col: str, min_gap_days: int) -> DataFrame:
    open_row = F.struct(F.col(day_col).alias(day_col), F.lit(OPEN).alias("status"))
    closed_row = F.struct(F.date_add("prev_date", 1).alias(day_col), F.lit(CLOSED).alias("status"))
    rows = F.when(is_gap(F.col("gap_days"), min_gap_days), F.array(closed_row, open_row)).otherwise(
        F.array(open_row))
    return gapped.select(*ks, F.inline(rows))


def status_timeline(
    log: DataFrame,
    keys: str | Sequence[str],
    day_col: str = "activity_date",
    min_gap_days: int = 30,
    distinct: bool = False,
) -> DataFrame:
    """Each activity row marked ``open``, plus one ``closed`` row on the first idle day of
    every closure, as ``keys, day, status``.

    With ``distinct=False`` the open rows keep the log's repeats; with ``distinct=True``
    there is one row per entity and day. A day never carries both statuses, because the
    first idle day of a closure is not an activity day.
    """
    check_threshold(min_gap_days)
    ks = keys_of(keys)
    if distinct:
        days = log.select(*ks, day_col).distinct()
        gapped = with_previous_day(days, ks, day_col)
    else:
        gapped = activity_gaps(log, ks, day_col)
    return _timeline_rows(gapped, ks, day_col, min_gap_days)
