"""Questions asked of a history on given dates: which period holds a date, and how many
entities are in a status on it.

Counting never joins periods to dates. Each period contributes ``+1`` on its first day
and ``-1`` on the day after its last; the count on a date is the running sum of those
changes up to it. The changes are pre-aggregated per day before they move, so the running
sum sees one row per status and changed day: a number bounded by the days in the history's
span, however many entities there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idlespan.functions.dates import END_DATE, OPEN, quarter_label, quarter_start


def quarter_starts(df: DataFrame, date_col: str) -> DataFrame:
    """``quarter, q_start``: the first day of every calendar quarter from the one holding the
    earliest date of ``date_col`` to the one holding the latest, labelled like ``Q3 2021``.

    NULL dates are ignored; no dates give no rows. One global aggregate yields the bounds,
    so the work is one pass over the column.
    """
    bounds = df.agg(
        quarter_start(F.min(date_col)).alias("_first"), quarter_start(F.max(date_col)).alias("_last"))
    starts = F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 3 MONTHS"))
    return (
        bounds.select(F.explode(starts).alias("q_start"))
        .select(quarter_label("q_start").alias("quarter"), "q_start")
    )


def quarter_calendar(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """``quarter, q_start`` for every quarter start from the quarter holding ``first`` to the
    one holding ``last``; no rows when ``first`` is after ``last``."""
    bounds = spark.range(1).select(
        quarter_start(F.lit(first)).alias("_first"), quarter_start(F.lit(last)).alias("_last"))
    starts = F.when(F.col("_first") <= F.col("_last"),
                    F.sequence("_first", "_last", F.expr("INTERVAL 3 MONTHS")))
    return bounds.select(F.explode(starts).alias("q_start")).select(
        quarter_label("q_start").alias("quarter"), "q_start")


def day_span(df: DataFrame, date_col: str, day_name: str = "day") -> DataFrame:
    """Every date from the earliest to the latest value of ``date_col``, inclusive."""
    bounds = df.agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))
    return bounds.select(F.explode(F.sequence("_first", "_last")).alias(day_name))


def _contains(date: Column) -> Column:
    return (F.col("valid_from") <= date) & (date <= F.col("valid_to"))


def status_as_of(history: DataFrame, dates: DataFrame, date_col: str) -> DataFrame:
    """Pair every row of ``dates`` with each period that contains its date.

    The periods of one entity never overlap, so each entity contributes at most one row
    per date. Returns the columns of ``dates`` followed by those of ``history``.

    Both sides are joined on the month of the date, and Spark picks the join from its own size
    estimates. Each period is expanded to the months it shares with the calendar's span: at
    most one row per entity and month plus one per period.
    """
    span = dates.agg(F.min(date_col).alias("_first"), F.max(date_col).alias("_last"))  # one row
    months = F.sequence(
        F.trunc(F.greatest("valid_from", "_first"), "month"),
        F.trunc(F.least("valid_to", "_last"), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    bucketed = (
        history.join(F.broadcast(span), (F.col("valid_from") <= F.col("_last")) & (F.col("valid_to") >= F.col("_first")))
        .withColumn("_month", F.explode(months))
    )
    calendar = dates.withColumn("_month", F.trunc(date_col, "month"))
    pairs = calendar.join(bucketed, "_month", "inner").where(_contains(F.col(date_col)))
    return pairs.select(*dates.columns, *history.columns)


def _changes(history: DataFrame, groups: Sequence[Column], end_date: dt.date, latest: Sequence[str] = ()) -> DataFrame:
    """By how many periods each group grows on each day: ``_group0, ..., _day, _delta``, and the
    greatest value of each column in ``latest``.

    One pass over the periods emits both changes; an open-ended period has no end.
    """
    up = F.struct(F.col("valid_from").alias("_day"), F.lit(1).alias("_delta"))
    down = F.when(
        F.col("valid_to") < F.lit(end_date),
        F.struct(F.date_add("valid_to", 1).alias("_day"), F.lit(-1).alias("_delta")))
    changes = F.inline(F.filter(F.array(up, down), lambda c: c.isNotNull()))
    names = [f"_group{i}" for i in range(len(groups))]
    return (
        history.select(*[g.alias(n) for g, n in zip(groups, names)], *latest, changes)
        .groupBy(*names, "_day")
        .agg(F.sum("_delta").alias("_delta"), *[F.max(c).alias(c) for c in latest])
    )


def counts_over_time(
    history: DataFrame,
    by: Sequence[str] = (),
    statuses: Sequence[str] = (OPEN,),
    until_last_day: bool = False,
    end_date: dt.date = END_DATE,
) -> DataFrame:
    """How many entities are in one of ``statuses``, as periods of constant count:
    ``by, n_entities, valid_from, valid_to``.

    ``by`` names columns of ``history`` to count by. The result has at most one row per group and
    day on which a count changed, whatever the number of entities; periods without
    entities are left out. It can be looked up with ``status_as_of`` like a history. With ``until_last_day`` the
    last period of a group ends on its last activity day; ``history`` must then be built ``with_last_day``.
    """
    periods = history.where(F.col("status").isin(list(statuses)))
    changes = _changes(periods, [F.col(c) for c in by], end_date, ["last_day"] if until_last_day else [])
    names = [f"_group{i}" for i in range(len(by))]
    groups = Window.partitionBy(*names)
    end = F.max("last_day").over(groups) if until_last_day else F.lit(end_date)
    days = groups.orderBy("_day")
    return (
        changes.withColumn("_end", end)
        .select(*[F.col(n).alias(c) for n, c in zip(names, by)],
                F.sum("_delta").over(days).cast("bigint").alias("n_entities"),
                F.col("_day").alias("valid_from"),
                F.least(F.date_sub(F.lead("_day").over(days), 1), "_end").alias("valid_to"))
        .where((F.col("n_entities") > 0) & (F.col("valid_from") <= F.col("valid_to")))
    )


def count_in_status_at(
    history: DataFrame,
    dates: DataFrame,
    date_col: str,
    statuses: Sequence[str] = (OPEN,),
    by_status: bool = False,
    keep_zero: bool = False,
    end_date: dt.date = END_DATE,
) -> DataFrame:
    """How many entities are in one of ``statuses`` on each row of ``dates``.

    Returns the columns of ``dates``, then ``status`` when ``by_status`` is set, then
    ``n_entities`` (``bigint``). Rows with a count of 0 are dropped unless ``keep_zero``.
    ``history`` must have ``status, valid_from, valid_to`` with non-overlapping periods per
    entity, as every history in this package has.
    """
    statuses = list(statuses)
    periods = history.where(F.col("status").isin(statuses))
    group = F.col("status") if by_status else F.lit(None).cast("string")
    point_type = F.struct(*[F.col(c) for c in dates.columns])
    changes = (
        _changes(periods, [group], end_date).withColumnRenamed("_group0", "_group")
        .withColumn("_point", F.lit(None).cast(dates.select(point_type.alias("p")).schema["p"].dataType))
    )
    groups = F.explode(F.array(*[F.lit(s) for s in statuses])) if by_status else F.lit(None).cast("string")
    points = dates.select(
        groups.alias("_group"), F.col(date_col).alias("_day"), F.lit(0).cast("bigint").alias("_delta"),
        point_type.alias("_point"))
    running = Window.partitionBy("_group").orderBy("_day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        changes.unionByName(points)
        .withColumn("n_entities", F.sum("_delta").over(running).cast("bigint"))
        .where(F.col("_point").isNotNull())
    )
    if not keep_zero:
        counted = counted.where(F.col("n_entities") > 0)
    status_cols = [F.col("_group").alias("status")] if by_status else []
    return counted.select(*[F.col(f"_point.{c}").alias(c) for c in dates.columns], *status_cols, "n_entities")
