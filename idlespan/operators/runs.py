"""Gaps-and-islands over a status timeline, the step-by-step route to the dimension.

``status_runs`` followed by ``collapse_runs`` turns a distinct timeline into the same
dimension that ``status_history`` builds in one pass. The two routes are kept because the
intermediate run numbers are useful on their own (for example to audit a history) and
because each checks the other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlespan.functions.dates import END_DATE
from idlespan.operators.gaps import day_window, keys_of


def status_runs(
    timeline: DataFrame,
    keys: str | Sequence[str],
    day_col: str = "activity_date",
    status_col: str = "status",
) -> DataFrame:
    """Number the runs of equal status in each entity's timeline.

    Adds ``run_id`` (``bigint``), the number of status changes from the entity's first row
    up to this row, so the first row has 0, and ``is_last_run``. The running count uses a
    ``RANGE`` frame, so rows that share a day share a run number. The timeline should hold
    one status per entity and day, as ``status_timeline(..., distinct=True)`` does.
    """
    ks = keys_of(keys)
    w = day_window(ks, day_col)
    changed = F.coalesce(F.col(status_col) != F.lag(status_col).over(w), F.lit(False)).cast("bigint")
    running = Window.partitionBy(*ks).orderBy(day_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = timeline.withColumn("_changed", changed).withColumn("run_id", F.sum("_changed").over(running))
    last = F.max("run_id").over(Window.partitionBy(*ks))
    return numbered.withColumn("is_last_run", F.col("run_id") == last).drop("_changed")


def collapse_runs(
    runs: DataFrame,
    keys: str | Sequence[str],
    day_col: str = "activity_date",
    status_col: str = "status",
    end_date: dt.date = END_DATE,
) -> DataFrame:
    """One type 2 row per run: ``keys, status, valid_from, valid_to``.

    Only the first row of each run is kept; a run ends the day before the next run's
    first row, and the last run ends on ``end_date``. Both steps share the window of
    ``status_runs``, so no aggregate or further shuffle is needed.
    """
    ks = keys_of(keys)
    w = day_window(ks, day_col)
    first_rows = runs.withColumn(
        "_first", F.coalesce(F.lag("run_id").over(w) != F.col("run_id"), F.lit(True))).where("_first")
    next_start = F.lead(day_col).over(w)
    return first_rows.select(
        *ks,
        F.col(status_col).alias("status"),
        F.col(day_col).alias("valid_from"),
        F.coalesce(F.date_sub(next_start, 1), F.lit(end_date)).alias("valid_to"),
    )
