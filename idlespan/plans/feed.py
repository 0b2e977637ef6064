"""Jobs over the franchise lines ``shop_daily_feed``: typing, quarantine, and the shop
dimension built from them alone or together with the daily summaries.

Lines of re-sent files and days reported twice are kept in the typed log (it is a record
of what arrived) but count once wherever trading days are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlespan.operators import count_ever_in_status, count_in_status_at, status_history
from idlespan.plans.shop_daily import DAY, HISTORY_ORDER, KEY, THRESHOLD, report_quarters, shop_activity
from idlespan.session import job_dir, new_job_dir
from idlespan.sinks.files import history_schema, read_csv, write_csv, write_table
from idlespan.sources.activity import trading_days
from idlespan.sources.feed import classify_lines, feed_lines, read_activity_csv, typed_lines
from idlespan.sources.tables import read_table


def feed_as_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored franchise lines under the CSV header names ``SHOP_ID, DATE, N_TRANS``."""
    return feed_lines(read_table(spark, tables_dir, "shop_daily_feed"))


def feed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(shop_id, activity_date)`` trading days from the usable franchise lines."""
    typed = typed_lines(feed_as_csv_lines(spark, tables_dir))
    return trading_days(typed.select(KEY, F.col("trans_date").alias(DAY)), KEY, DAY)


def shop_daily_typed(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The usable franchise lines as a typed daily log, written as a Parquet table."""
    target = target or new_job_dir(spark, "shop_daily_typed")
    write_table(typed_lines(feed_as_csv_lines(spark, tables_dir)), target)
    return spark.read.parquet(target)


#: Lines as the quarantine job writes them; declared, so that a feed without lines can be read back.
CLASSIFIED = ("source_file string, line_no bigint, shop_id bigint, trans_date date, n_trans bigint, reason string, "
              "outcome string")


def shop_daily_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every franchise line that cannot feed the log, with its reason.

    Each line is classified once and written in one pass to ``<target>/lines``,
    partitioned by ``outcome``: the typed log under ``outcome=typed`` and the rejected
    lines with their reasons beside it under ``outcome=rejected``. Returns the rejected
    lines: ``source_file, line_no, reason``.
    """
    target = target or new_job_dir(spark, "shop_daily_quarantine")
    classified = classify_lines(feed_as_csv_lines(spark, tables_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("rejected")))
    write_table(classified, f"{target}/lines", partition_by=["outcome"])
    return quarantined_lines(spark, target)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """The rejected lines written by ``shop_daily_quarantine`` at ``target``."""
    lines = spark.read.schema(CLASSIFIED).parquet(f"{target}/lines")
    return lines.where(F.col("outcome") == "rejected").select("source_file", "line_no", "reason")


def typed_beside_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The typed log written by ``shop_daily_quarantine`` at ``target``."""
    lines = spark.read.schema(CLASSIFIED).parquet(f"{target}/lines")
    return lines.where(F.col("outcome") == "typed").select("source_file", "line_no", KEY, "trans_date", "n_trans")


def feed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_history(feed_days(spark, tables_dir), KEY, DAY, THRESHOLD)


def shop_status_dimension_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The shop dimension from the franchise lines, exported as CSV ordered by shop and start.

    Returns the export, read back under its schema.
    """
    target = target or job_dir(spark, "shop_status_dimension_csv", tables_dir)
    write_csv(feed_history(spark, tables_dir), target, order_by=HISTORY_ORDER)
    return read_csv(spark, target, history_schema(KEY))


def shop_status_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The franchise report in one run: the dimension, the ever-closed count and the open
    counts on each reporting quarter start.

    The dimension is written first (``<target>/dimension``, ordered by shop and start) and
    both counts are computed from the written table, so the history is built once.
    Writes ``<target>/ever_closed`` (one row, ``n_entities``) and
    ``<target>/open_at_quarter_start`` (ordered by ``q_start``). Returns the dimension.
    """
    target = target or new_job_dir(spark, "shop_status_report")
    write_table(feed_history(spark, tables_dir), f"{target}/dimension", order_by=HISTORY_ORDER)
    dimension = spark.read.parquet(f"{target}/dimension")
    write_table(count_ever_in_status(dimension, KEY), f"{target}/ever_closed")
    open_counts = count_in_status_at(dimension, report_quarters(spark, tables_dir), "q_start")
    write_table(open_counts.select("q_start", "n_entities"), f"{target}/open_at_quarter_start", order_by=["q_start"])
    return dimension


def combined_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(shop_id, activity_date)`` trading days from both reporting channels."""
    daily = shop_activity(spark, tables_dir)
    typed = typed_lines(feed_as_csv_lines(spark, tables_dir)).select(KEY, F.col("trans_date").alias(DAY))
    return trading_days(daily.unionByName(typed), KEY, DAY)


def status_history_combined_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One shop dimension from both reporting channels; a day in both counts once."""
    return status_history(combined_days(spark, tables_dir), KEY, DAY, THRESHOLD)


def status_history_from_csv_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """The shop dimension from a folder of CSV files with a header ``SHOP_ID, DATE, N_TRANS``.

    Writes it to ``target`` as a Parquet table ordered by shop and start, replacing the one before,
    and returns the written table. Lines that name no shop or no real date are left out.
    """
    typed = typed_lines(read_activity_csv(spark, folder))
    days = trading_days(typed.select(KEY, F.col("trans_date").alias(DAY)), KEY, DAY)
    write_table(status_history(days, KEY, DAY, THRESHOLD), target, order_by=HISTORY_ORDER)
    return spark.read.schema(history_schema(KEY)).parquet(target)


# The jobs of this module, each (spark, tables_dir) -> DataFrame.
JOBS = (
    "shop_daily_typed",
    "shop_daily_quarantine",
    "shop_status_dimension_csv",
    "shop_status_report",
    "status_history_combined_sources",
)
