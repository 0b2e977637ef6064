"""Jobs that bring the shop master ``shops`` next to the activity history.

Shop ids in the activity that the master lacks are kept, with NULL attributes, so no
activity is lost to a missing master row. Joins on ``shop_id`` are left to Catalyst: the
master is a dimension, broadcast when Spark's size estimate allows and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlespan.operators import counts_over_time, inactive_periods, status_as_of
from idlespan.plans.shop_daily import DAY, KEY, THRESHOLD, report_quarters, shop_days
from idlespan.operators.history import status_history
from idlespan.sources.tables import read_table


def declared_closure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop with a closure declared by the office, checked against its trading days.

    Returns ``shop_id, declared_closed_on, status_on_declared_day`` (the status of the
    shop's period that holds the declared day; NULL when the shop had not traded by then
    or never traded), ``last_trading_day`` and ``trades_after_declared``, true when the
    shop traded after the day it was declared closed.
    """
    declared = read_table(spark, tables_dir, "shops", KEY, "declared_closed_on").where(
        F.col("declared_closed_on").isNotNull())
    # The history carries each shop's last day on its current row, so one pass over the
    # log serves both the status on the declared day and the last trading day.
    history = status_history(shop_days(spark, tables_dir), KEY, DAY, THRESHOLD, with_last_day=True)
    d = F.col("declared_closed_on")
    holds_day = (F.col("valid_from") <= d) & (d <= F.col("valid_to"))
    return (
        declared.join(history, KEY, "left")
        .groupBy(KEY, "declared_closed_on")
        .agg(
            F.max(F.when(holds_day, F.col("status"))).alias("status_on_declared_day"),
            F.max("last_day").alias("last_trading_day"),
        )
        .withColumn("trades_after_declared", F.coalesce(F.col("last_trading_day") > d, F.lit(False)))
    )


def open_shops_by_format_at_quarter_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open shops on each reporting quarter start per shop format (NULL for unknown shops).

    One row per quarter start and format with at least one open shop.
    """
    formats = read_table(spark, tables_dir, "shops", KEY, "shop_format")
    history = status_history(shop_days(spark, tables_dir), KEY, DAY, THRESHOLD)
    counts = counts_over_time(history.join(formats, KEY, "left"), by=["shop_format"])
    return status_as_of(counts, report_quarters(spark, tables_dir), "q_start").select("q_start", "shop_format", "n_entities")


# Bands of idle days for closure lengths, by their lowest number of idle days.
IDLE_BANDS = ((90, "90+"), (60, "60-89"), (29, "29-59"))


def closure_lengths_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closures per shop format and length band: ``shop_format, idle_band, n_closures, n_shops``.

    A closure's length is its number of idle days (at least 29 with the default threshold);
    the bands are 29-59, 60-89 and 90 or more. Shops missing from the master count under a
    NULL format.
    """
    formats = read_table(spark, tables_dir, "shops", KEY, "shop_format")
    closures = inactive_periods(shop_days(spark, tables_dir), KEY, DAY, THRESHOLD)
    idle = F.datediff("inactive_to", "inactive_from") + 1
    band = F.when(idle >= IDLE_BANDS[0][0], IDLE_BANDS[0][1])
    for low, label in IDLE_BANDS[1:]:
        band = band.when(idle >= low, label)
    return (
        closures.join(formats, KEY, "left")
        .groupBy("shop_format", band.alias("idle_band"))
        .agg(F.count(F.lit(1)).alias("n_closures"), F.count_distinct(KEY).alias("n_shops"))
    )


# The jobs of this module, each (spark, tables_dir) -> DataFrame.
JOBS = (
    "declared_closure_check",
    "open_shops_by_format_at_quarter_start",
    "closure_lengths_by_format",
)
