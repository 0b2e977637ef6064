"""Declared schemas of the shop tables and a reader that applies them.

Reading with a declared schema means a file whose columns drift in type fails at the
scan instead of deep inside a job, and Spark skips schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHOPS = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("shop_code", T.StringType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("shop_format", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("reporting", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("declared_closed_on", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

SHOP_DAILY = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("trans_date", T.DateType()),
    T.StructField("n_trans", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

SHOP_DAILY_FEED = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("shop_id_raw", T.StringType()),
    T.StructField("date_raw", T.StringType()),
    T.StructField("n_trans_raw", T.StringType()),
])

SHOP_TRANSACTIONS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SHOP_CLOSURE_PLANS = T.StructType([
    T.StructField("plan_id", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("planned_from", T.DateType()),
    T.StructField("planned_to", T.DateType()),
    T.StructField("reason", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
])

REPORT_QUARTERS = T.StructType([
    T.StructField("quarter", T.StringType()),
    T.StructField("q_start", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "shops": SHOPS,
    "shop_daily": SHOP_DAILY,
    "shop_daily_feed": SHOP_DAILY_FEED,
    "shop_transactions": SHOP_TRANSACTIONS,
    "shop_closure_plans": SHOP_CLOSURE_PLANS,
    "report_quarters": REPORT_QUARTERS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one Parquet table, with its declared schema when it has one.

    Naming ``columns`` prunes the scan to them, so the Parquet reader decodes nothing else.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
