"""Keeping the shop dimension table current as new loads of ``shop_daily`` arrive.

``build_dimension`` creates the maintained table from the rows loaded so far;
``merge_load`` adds a later load, late rows for old days included, or replaces one that is sent again with
corrections, and rewrites only the buckets of shops that gained or lost a day. Both are idempotent: running a load again, or
after a failure part-way, leaves the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlespan.functions.dates import utc_date
from idlespan.plans.shop_daily import DAY, KEY, THRESHOLD
from idlespan.session import job_dir
from idlespan.sinks.day_store import LOAD_ID, DayStore
from idlespan.sources.activity import activity_log
from idlespan.sources.tables import read_table
from idlespan.streaming.maintained import current_dimension, refresh_status

# Loads reported from this instant on are merged into a table built from earlier ones.
UPSERT_CUTOFF = dt.datetime(2022, 12, 1, tzinfo=dt.timezone.utc)


def shop_store(spark: SparkSession, root: str, n_buckets: int | None = None) -> DayStore:
    return DayStore(spark, root, [KEY], DAY, n_buckets)


def daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_daily", KEY, "trans_date", "reported_at")


def load_days(rows: DataFrame) -> DataFrame:
    """The trading days carried by a batch of ``shop_daily`` rows."""
    return activity_log(rows, KEY, "trans_date", date_name=DAY).distinct()


def build_dimension(store: DayStore, rows: DataFrame, load_id: str, min_gap_days: int = THRESHOLD) -> None:
    """Create the maintained dimension from a first load (every bucket is computed)."""
    store.add(load_days(rows), load_id)
    refresh_status(store, None, min_gap_days)
    store.settle(load_id)


def merge_load(store: DayStore, rows: DataFrame, load_id: str, min_gap_days: int = THRESHOLD) -> list[int] | None:
    """Merge a later load and return the buckets that were rewritten (None: all of them)."""
    touched = store.add(load_days(rows), load_id)
    refresh_status(store, touched, min_gap_days)
    store.settle(load_id)
    return touched


def month_of_load(reported_at: str = "reported_at") -> Column:
    """The load that a row came with: all rows reported in one calendar month (UTC), such as ``2022-07``."""
    return F.date_format(utc_date(reported_at), "yyyy-MM")


def build_from_loads(store: DayStore, rows: DataFrame, min_gap_days: int = THRESHOLD) -> None:
    """Create the maintained dimension from all monthly loads at once, each kept apart so that it can be replaced later."""
    log = rows.withColumn(LOAD_ID, month_of_load())
    store.add_all(activity_log(log, [LOAD_ID, KEY], "trans_date", date_name=DAY))
    refresh_status(store, None, min_gap_days)
    store.settle(*[r[0] for r in log.select(LOAD_ID).distinct().collect()])  # one short name for each month


def shop_status_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the dimension from rows reported before the cutoff, merge the rest, and return
    the merged table, which equals a full rebuild over all rows."""
    store = shop_store(spark, root or job_dir(spark, "shop_status_upsert", tables_dir))
    rows = daily_rows(spark, tables_dir)
    cutoff = F.lit(UPSERT_CUTOFF)
    build_dimension(store, rows.where(F.col("reported_at") < cutoff), "before-cutoff")
    merge_load(store, rows.where(F.col("reported_at") >= cutoff), "from-cutoff")
    return current_dimension(store)


# The jobs of this module, each (spark, tables_dir) -> DataFrame.
JOBS = (
    "shop_status_upsert",
)
