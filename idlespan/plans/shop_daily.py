"""Jobs over the daily summary table ``shop_daily``.

Each job takes a session and the folder holding the tables and returns a lazy
``DataFrame``; jobs whose purpose is an output (a table, a CSV export) write it under the
session's shared checkpoint folder and return what they wrote, read back.

The rules every job shares: a row with a NULL ``shop_id`` or ``trans_date`` is not
activity; ``n_trans`` is ignored, so a day with zero or unknown transactions still counts
as trading; repeated rows and re-reported days count once wherever days are compared.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlespan.functions.dates import CLOSED, OPEN, STATUSES
from idlespan.operators import (
    activity_gaps as gaps_op,
    closures_per_entity,
    collapse_runs as collapse_op,
    count_by_status,
    count_entities_with_gap,
    count_in_status_at,
    counts_over_time,
    estimate_entities_with_gap,
    inactive_periods as inactive_op,
    observed_status_spans as observed_op,
    quarter_starts as quarter_starts_op,
    status_as_of as status_as_of_op,
    status_changes,
    status_history,
    status_runs as runs_op,
    status_timeline as timeline_op,
)
from idlespan.operators.versions import history_versions
from idlespan.session import job_dir, new_job_dir
from idlespan.sinks.files import history_schema, read_csv, write_csv, write_table
from idlespan.sources.activity import activity_log as log_op
from idlespan.sources.activity import trading_days
from idlespan.sources.tables import read_table

KEY = "shop_id"
DAY = "activity_date"
THRESHOLD = 30
HISTORY_ORDER = (KEY, "valid_from")


def shop_activity(spark: SparkSession, tables_dir: str, reported_before: dt.datetime | None = None) -> DataFrame:
    """``shop_id, activity_date`` for every usable row of ``shop_daily`` (repeats kept).

    With ``reported_before`` (an aware ``datetime``), only rows loaded before that instant
    are used; the bound is pushed to the Parquet scan.
    """
    daily = read_table(spark, tables_dir, "shop_daily", KEY, "trans_date", "reported_at")
    if reported_before is not None:
        daily = daily.where(F.col("reported_at") < F.lit(reported_before))
    return log_op(daily, KEY, "trans_date", date_name=DAY)


def shop_days(spark: SparkSession, tables_dir: str, reported_before: dt.datetime | None = None) -> DataFrame:
    """Distinct ``(shop_id, activity_date)`` trading days."""
    return trading_days(shop_activity(spark, tables_dir, reported_before), KEY, DAY)


def shop_history(
    spark: SparkSession,
    tables_dir: str,
    min_gap_days: int = THRESHOLD,
    reported_before: dt.datetime | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """The open/closed dimension of every shop: ``shop_id, status, valid_from, valid_to``.

    ``reported_before`` keeps only rows loaded before an instant; ``as_of`` closes shops
    whose silence up to that day meets the threshold (see ``status_history``).
    """
    days = shop_days(spark, tables_dir, reported_before)
    return status_history(days, KEY, DAY, min_gap_days, as_of=as_of)


def report_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_quarters", "quarter", "q_start")


# --- the log and its gaps -------------------------------------------------------------


def activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed shop and trading-day pairs, repeats kept, measure dropped."""
    return shop_activity(spark, tables_dir)


def activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity row with the shop's previous activity date and the days since it."""
    return gaps_op(shop_activity(spark, tables_dir), KEY, DAY).select(KEY, DAY, "prev_date", "gap_days")


def inactive_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closure: the idle days between two trading days at least 30 days apart."""
    return inactive_op(shop_days(spark, tables_dir), KEY, DAY, THRESHOLD)


def status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows marked open, repeats kept, plus a closed row on each closure's first day."""
    return timeline_op(shop_activity(spark, tables_dir), KEY, DAY, THRESHOLD, distinct=False)


def status_timeline_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timeline with one row per shop and day."""
    return timeline_op(shop_activity(spark, tables_dir), KEY, DAY, THRESHOLD, distinct=True)


def status_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of equal status numbered in each shop's distinct timeline, latest run flagged."""
    return runs_op(status_timeline_distinct(spark, tables_dir), KEY, DAY)


def collapse_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension built step by step: distinct timeline, numbered runs, one row per run."""
    return collapse_op(status_runs(spark, tables_dir), KEY, DAY)


# --- the dimension ----------------------------------------------------------------------


def shop_status_dimension(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Build the shop dimension and write it as a Parquet table ordered by shop and start.

    The target is replaced as a whole, so a rerun after a failure leaves the same table.
    Returns the written table.
    """
    target = target or job_dir(spark, "shop_status_dimension", tables_dir)
    write_table(shop_history(spark, tables_dir), target, order_by=HISTORY_ORDER)
    return spark.read.parquet(target)


def status_history_first_200(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 200 dimension rows in shop and start-date order (a top-k, not a full sort)."""
    return shop_history(spark, tables_dir).orderBy(*HISTORY_ORDER).limit(200)


def status_history_threshold_31(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension with a threshold of 31: thirty idle days are needed to close."""
    return shop_history(spark, tables_dir, min_gap_days=31)


# Load time for the history as it was known then.
AS_REPORTED_AT = dt.datetime(2022, 7, 1, tzinfo=dt.timezone.utc)


def status_history_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension as known at a past load time: rows reported later are left out."""
    return shop_history(spark, tables_dir, reported_before=AS_REPORTED_AT)


def shop_status_bitemporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the dimension: each period with the load time that brought it and the one that replaced it.

    Returns ``shop_id, status, valid_from, valid_to, known_from, known_until``; periods that still hold have no ``known_until``.
    """
    daily = read_table(spark, tables_dir, "shop_daily", KEY, "trans_date", "reported_at").dropna(subset=[KEY, "trans_date"])
    return history_versions(daily, KEY, "trans_date", "reported_at", THRESHOLD)


# Day as of which a final silence of at least the threshold closes a shop.
SILENCE_AS_OF = dt.date(2022, 12, 31)


def status_history_closing_silence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension as of a day, closing shops whose silence up to it meets the threshold."""
    return shop_history(spark, tables_dir, as_of=SILENCE_AS_OF)


def observed_status_spans(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The history seen only on trading days (a day after a long gap is labelled closed),
    exported as CSV ordered by shop and start. Returns the export, read back."""
    target = target or new_job_dir(spark, "observed_status_spans")
    spans = observed_op(shop_days(spark, tables_dir), KEY, DAY, THRESHOLD)
    write_csv(spans, target, order_by=HISTORY_ORDER)
    return read_csv(spark, target, history_schema(KEY))


def shop_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closing and reopening of a shop, as dated events: a change feed of the dimension."""
    return status_changes(shop_history(spark, tables_dir), KEY)


# --- counts -----------------------------------------------------------------------------


def shops_ever_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of shops with at least one closed period."""
    return count_entities_with_gap(shop_days(spark, tables_dir), KEY, DAY, THRESHOLD)


def shops_ever_closed_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: a sketch estimate of the shops ever closed, within a few percent."""
    return estimate_entities_with_gap(shop_days(spark, tables_dir), KEY, DAY, THRESHOLD)


def shops_ever_in_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each status that occurs, the number of shops ever in it."""
    return count_by_status(shop_history(spark, tables_dir), KEY)


def closures_per_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, its closures and the idle days they cover."""
    return closures_per_entity(shop_days(spark, tables_dir), KEY, DAY, THRESHOLD)


# --- dates ------------------------------------------------------------------------------


def quarter_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled quarter starts covering the span of the daily log."""
    daily = read_table(spark, tables_dir, "shop_daily", "trans_date")
    return quarter_starts_op(daily, "trans_date")


def status_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reporting quarter start paired with the period of every shop that contains it."""
    pairs = status_as_of_op(shop_history(spark, tables_dir), report_quarters(spark, tables_dir), "q_start")
    return pairs.select("quarter", "q_start", KEY, "status", "valid_from", "valid_to")


def shops_open_at_quarter_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops open on the first day of each reporting quarter, ordered by quarter start."""
    counts = count_in_status_at(shop_history(spark, tables_dir), report_quarters(spark, tables_dir), "q_start")
    return counts.select("q_start", "n_entities").orderBy("q_start")


def shops_open_at_quarter_start_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops open on each reporting quarter start, with a zero row for empty quarters."""
    counts = count_in_status_at(
        shop_history(spark, tables_dir), report_quarters(spark, tables_dir), "q_start", keep_zero=True)
    return counts.select("quarter", "q_start", "n_entities")


def closed_shops_at_quarter_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops in a closed period on the first day of each reporting quarter."""
    counts = count_in_status_at(
        shop_history(spark, tables_dir), report_quarters(spark, tables_dir), "q_start", statuses=(CLOSED,))
    return counts.select("q_start", "n_entities")


def shops_in_status_at_quarter_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops in each status on the first day of each reporting quarter."""
    counts = count_in_status_at(
        shop_history(spark, tables_dir), report_quarters(spark, tables_dir), "q_start",
        statuses=STATUSES, by_status=True)
    return counts.select("q_start", "status", "n_entities")


def open_shops_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops open on every calendar day from the first to the last trading day."""
    history = status_history(shop_days(spark, tables_dir), KEY, DAY, THRESHOLD, with_last_day=True)
    counts = counts_over_time(history, until_last_day=True)
    return counts.select(F.explode(F.sequence("valid_from", "valid_to")).alias("day"), "n_entities")


def open_counts_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open shops on each reporting quarter start, as published at the quarter's end and as known now.

    Late rows add trading days, which can open a shop earlier than was known, or close a silence that
    ended later. Returns ``quarter, q_start, n_published, n_now, n_added, n_removed``, one row per quarter.

    Every version of every open period carries the load times between which it was known. The versions that hold a quarter's first
    day are looked up once; those known at the quarter's end give the published count, those that still hold today's.
    """
    quarters = report_quarters(spark, tables_dir)
    versions = shop_status_bitemporal(spark, tables_dir).where(F.col("status") == OPEN)
    published_at = F.to_timestamp_ltz(F.concat(F.add_months("q_start", 3).cast("string"), F.lit(" 00:00:00Z")))
    published = (F.col("known_from") < published_at) & (F.col("known_until").isNull() | (F.col("known_until") >= published_at))
    shops = (
        status_as_of_op(versions, quarters.select("q_start"), "q_start")
        .groupBy(KEY, "q_start").agg(F.bool_or(published).alias("then"), F.bool_or(F.col("known_until").isNull()).alias("now"))
    )
    counts = shops.groupBy("q_start").agg(
        F.count_if("then").alias("n_published"), F.count_if("now").alias("n_now"),
        F.count_if(F.col("now") & ~F.col("then")).alias("n_added"),
        F.count_if(F.col("then") & ~F.col("now")).alias("n_removed"))
    return quarters.join(counts, "q_start", "left").fillna(0).select(
        "quarter", "q_start", "n_published", "n_now", "n_added", "n_removed")


# Day on which every shop's status is looked up.
STATUS_DAY = dt.date(2022, 6, 30)


def shop_status_on_date(spark: SparkSession, tables_dir: str, day: dt.date = STATUS_DAY) -> DataFrame:
    """Each shop's status and current period on a chosen day (shops that had started by then)."""
    d = F.lit(day)
    return (
        shop_history(spark, tables_dir)
        .where((F.col("valid_from") <= d) & (d <= F.col("valid_to")))
        .select(KEY, "status", "valid_from", "valid_to")
    )


# The jobs of this module, each (spark, tables_dir) -> DataFrame.
JOBS = (
    "activity_log",
    "activity_gaps",
    "inactive_periods",
    "status_timeline",
    "status_timeline_distinct",
    "status_runs",
    "collapse_runs",
    "shop_status_dimension",
    "status_history_first_200",
    "status_history_threshold_31",
    "status_history_as_reported",
    "shop_status_bitemporal",
    "status_history_closing_silence",
    "observed_status_spans",
    "shop_status_changes",
    "shops_ever_closed",
    "shops_ever_closed_approx",
    "shops_ever_in_status",
    "closures_per_shop",
    "quarter_starts",
    "status_as_of",
    "shops_open_at_quarter_start",
    "shops_open_at_quarter_start_filled",
    "closed_shops_at_quarter_start",
    "shops_in_status_at_quarter_start",
    "open_shops_daily",
    "open_counts_restated",
    "shop_status_on_date",
)
