"""The whole analysis on catalog tables: the log is read by name, and every result is saved under a name.

A log that several jobs use is first saved as distinct trading days, bucketed by shop. The history, and anything
else that looks at one shop at a time, is then built without moving a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idlespan.operators import count_ever_in_status, count_in_status_at, status_history
from idlespan.plans.shop_daily import DAY, HISTORY_ORDER, KEY, THRESHOLD
from idlespan.sinks.catalog import save_as_table
from idlespan.sources.activity import activity_log, trading_days

DAYS_TABLE = "shop_days"
DIMENSION_TABLE = "shop_status"
EVER_CLOSED_TABLE = "shops_ever_closed"
OPEN_TABLE = "shops_open_at_quarter_start"


def save_shop_days(spark: SparkSession, daily: str, schema: str) -> DataFrame:
    """Save the trading days of table ``daily``, a log of ``shop_id`` and ``trans_date``, as ``<schema>.shop_days``."""
    log = activity_log(spark.table(daily), KEY, "trans_date", date_name=DAY)
    return save_as_table(trading_days(log, KEY, DAY), f"{schema}.{DAYS_TABLE}", order_by=[DAY], bucket_by=KEY)


def shop_status_from_catalog(spark: SparkSession, daily: str, quarters: str, schema: str) -> DataFrame:
    """Build the shop dimension from catalog table ``daily`` and answer both questions from it.

    Tables are named ``schema.table``; ``quarters`` has the first days ``q_start`` to report on. Saves in ``schema``, replacing what is
    there: ``shop_days``, ``shop_status`` (the dimension, ordered by shop and start), ``shops_ever_closed`` (one row, ``n_entities``) and
    ``shops_open_at_quarter_start`` (``q_start, n_entities``). Returns the dimension by its name.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    days = save_shop_days(spark, daily, schema)
    dimension = save_as_table(status_history(days, KEY, DAY, THRESHOLD), f"{schema}.{DIMENSION_TABLE}", HISTORY_ORDER)
    save_as_table(count_ever_in_status(dimension, KEY), f"{schema}.{EVER_CLOSED_TABLE}")
    opened = count_in_status_at(dimension, spark.table(quarters).select("q_start"), "q_start")
    save_as_table(opened, f"{schema}.{OPEN_TABLE}", ["q_start"])
    return dimension
