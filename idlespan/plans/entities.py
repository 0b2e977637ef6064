"""The same histories for other kinds of entity: suppliers by shipment day, customers by
order day and users by event day.

Dates come from ``timestamp_ntz`` columns, so an entity's day is the wall-clock date as
written, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlespan.operators import (
    count_entities_with_gap,
    counts_over_time,
    observed_status_spans,
    status_history,
)
from idlespan.sources.activity import activity_log, trading_days
from idlespan.sources.tables import read_table

ENTITY = "entity_id"
DAY = "activity_date"


def entity_days(spark: SparkSession, tables_dir: str, table: str, key: str, date: str) -> DataFrame:
    """Distinct ``(entity_id, activity_date)`` pairs of any table with a key and a date."""
    log = activity_log(read_table(spark, tables_dir, table, key, date), key, date, key_name=ENTITY, date_name=DAY)
    return trading_days(log, ENTITY, DAY)


def supplier_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_days(spark, tables_dir, "lineitem", "l_suppkey", "l_shipdate")


def customer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_days(spark, tables_dir, "orders", "o_custkey", "o_orderdate")


def user_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_days(spark, tables_dir, "events", "user_id", "ts")


def status_history_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open/closed dimension of suppliers from their shipment days (threshold 30)."""
    return status_history(supplier_days(spark, tables_dir), ENTITY, DAY, 30)


def suppliers_ever_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: suppliers with at least one closed period."""
    return count_entities_with_gap(supplier_days(spark, tables_dir), ENTITY, DAY, 30)


def suppliers_open_at_quarter_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers open on the first day of every quarter the shipment log spans."""
    history = status_history(supplier_days(spark, tables_dir), ENTITY, DAY, 30, with_last_day=True)
    counts = counts_over_time(history, until_last_day=True)
    starts = F.sequence(F.trunc("valid_from", "quarter"), F.trunc("valid_to", "quarter"), F.expr("INTERVAL 3 MONTHS"))
    # The quarter holding a period's first day may have started before it.
    return (
        counts.select(F.explode(starts).alias("q_start"), "n_entities", "valid_from")
        .where(F.col("q_start") >= F.col("valid_from"))
        .select("q_start", "n_entities")
    )


def status_history_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open/closed dimension of customers from their order days, a sparse log."""
    return status_history(customer_days(spark, tables_dir), ENTITY, DAY, 30)


def observed_status_spans_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of customers as seen on order days only."""
    return observed_status_spans(customer_days(spark, tables_dir), ENTITY, DAY, 30)


def status_history_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open/closed dimension of users from their event days, with a three-day threshold."""
    return status_history(user_days(spark, tables_dir), ENTITY, DAY, 3)


# The jobs of this module, each (spark, tables_dir) -> DataFrame.
JOBS = (
    "status_history_suppliers",
    "suppliers_ever_closed",
    "suppliers_open_at_quarter_start",
    "status_history_customers",
    "observed_status_spans_customers",
    "status_history_events",
)
