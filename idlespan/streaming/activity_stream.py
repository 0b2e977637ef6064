"""Structured Streaming jobs that keep maintained tables current while rows arrive.

Late rows can reopen or close any earlier part of an entity's history, so a watermark
that drops them would lose results. Instead each micro-batch is reduced to its distinct
``(entity, day)`` pairs, stored under its batch id in a ``DayStore``, and the buckets it
touched are recomputed from all of their stored days. The sink is a ``foreachBatch``
function whose every write replaces partitions named by the batch id or the bucket, so
when Spark replays a batch after a failure it writes the same files again: with the
query's checkpoint, the tables neither lose nor double-count a row across restarts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from idlespan.sinks.day_store import DayStore
from idlespan.sources.activity import FIRST_VALID_PAYMENT_DAY, activity_log
from idlespan.streaming.maintained import refresh_spans, refresh_status

DaysOf = Callable[[DataFrame], DataFrame]
Refresh = Callable[[DayStore, Sequence[int] | None, str], None]


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path``, read as a stream under a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def maintain(
    rows: DataFrame,
    store: DayStore,
    days_of: DaysOf,
    refresh: Refresh,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a query that adds each micro-batch's days to ``store`` and refreshes the touched buckets.

    With ``available_now`` the query processes what has arrived and stops; otherwise it
    runs on ``processing_time`` triggers until stopped. Restarting with the same
    ``checkpoint`` resumes after the last committed batch.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        load_id = f"batch-{batch_id:010d}"
        touched = store.add(days_of(batch), load_id)
        refresh(store, touched, load_id)
        store.settle(load_id)

    writer = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_summary_days(key: str = "shop_id", date: str = "trans_date", day_col: str = "activity_date") -> DaysOf:
    """Trading days of daily summary rows: NULL keys and dates dropped, measure ignored."""
    return lambda rows: activity_log(rows, key, date, date_name=day_col).distinct()


def payment_days_of(
    key: str = "shop_id", ts: str = "txn_ts", day_col: str = "activity_date",
    first_valid_day: dt.date = FIRST_VALID_PAYMENT_DAY,
) -> DaysOf:
    """Trading days of payment rows: the wall-clock day of each payment, clock errors dropped.

    Copies of a payment share its day, so the distinct days need no payment-id state.
    """
    first_valid_ts = dt.datetime.combine(first_valid_day, dt.time())

    def days(rows: DataFrame) -> DataFrame:
        valid = rows.where(F.col(ts) >= F.lit(first_valid_ts).cast(rows.schema[ts].dataType))
        return activity_log(valid, key, ts, date_name=day_col).distinct()

    return days


def status_refresh(min_gap_days: int = 30) -> Refresh:
    return lambda store, buckets, load_id: refresh_status(store, buckets, min_gap_days)


def spans_refresh(min_gap_days: int = 30) -> Refresh:
    return lambda store, buckets, load_id: refresh_spans(store, buckets, min_gap_days)


def run_status_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    store: DayStore,
    checkpoint: str,
    min_gap_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every daily summary file that has arrived in ``source`` and stop.

    ``max_files_per_trigger`` bounds the size of each micro-batch when a backlog has built up.
    """
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    query = maintain(rows, store, daily_summary_days(), status_refresh(min_gap_days), checkpoint)
    query.awaitTermination()


def run_spans_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    store: DayStore,
    checkpoint: str,
    min_gap_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every payment file that has arrived in ``source`` and stop.

    ``max_files_per_trigger`` bounds the size of each micro-batch when a backlog has built up.
    """
    rows = read_stream(spark, source, schema, max_files_per_trigger)
    query = maintain(rows, store, payment_days_of(), spans_refresh(min_gap_days), checkpoint)
    query.awaitTermination()
