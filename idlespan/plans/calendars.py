"""Compact trading calendars, kept load by load, from which later questions are answered without the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlespan.operators import calendar_text, merge_calendars, n_active_days, year_calendars
from idlespan.plans.maintenance import daily_rows, month_of_load
from idlespan.plans.shop_daily import DAY, KEY
from idlespan.session import job_dir
from idlespan.sinks.day_store import LOAD_ID, overwrite_partitions
from idlespan.sources.activity import activity_log


def save_load_calendars(rows: DataFrame, target: str) -> None:
    """Save the calendars of each monthly load in ``rows`` under ``target``, in place of those it had for that load.

    A load sent again, with rows withdrawn too, is thus put right by saving it once more.
    """
    log = activity_log(rows.withColumn(LOAD_ID, month_of_load()), [LOAD_ID, KEY], "trans_date", date_name=DAY)
    overwrite_partitions(year_calendars(log, [LOAD_ID, KEY], DAY), target, [LOAD_ID])


def saved_calendars(spark: SparkSession, target: str) -> DataFrame:
    """One calendar per shop and year, merged from those of all saved loads."""
    words = ", ".join(f"days_{i} bigint" for i in range(6))
    return merge_calendars(spark.read.schema(f"{KEY} bigint, year int, {words}, {LOAD_ID} string").parquet(target), KEY)


def shop_year_calendars(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The trading days of each shop and year as text: ``shop_id, year, n_days, calendar``.

    ``calendar`` has ``1`` or ``0`` for each day of the year, from 1 January on.
    """
    target = target or job_dir(spark, "shop_year_calendars", tables_dir)
    save_load_calendars(daily_rows(spark, tables_dir), target)
    return saved_calendars(spark, target).select(KEY, "year", n_active_days().alias("n_days"), calendar_text().alias("calendar"))


# The jobs of this module, each (spark, tables_dir) -> DataFrame.
JOBS = (
    "shop_year_calendars",
)
