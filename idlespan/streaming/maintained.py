"""Tables kept current from a ``DayStore``: the open/closed dimension, the per-bucket count
of entities ever closed, and trading spans.

A refresh recomputes the buckets that a load touched from their stored days and replaces their
partitions. There is one path for every load, in order, late or sent again, so the result after any
sequence of loads equals a batch build over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlespan.functions.dates import CLOSED
from idlespan.operators.history import status_history, trading_spans
from idlespan.sinks.day_store import BUCKET, DayStore, overwrite_partitions

DIMENSION = "dimension"
CLOSED_COUNTS = "closed_counts"
SPANS = "spans"

_COUNTS = T.StructType([T.StructField("n_entities", T.LongType()), T.StructField(BUCKET, T.IntegerType())])


def _history(store: DayStore, buckets: Sequence[int] | None, min_gap_days: int = 30) -> DataFrame:
    return status_history(store.days(buckets), store.bucket_keys, store.day_col, min_gap_days)


def _spans(store: DayStore, buckets: Sequence[int] | None, min_gap_days: int = 30) -> DataFrame:
    return trading_spans(store.days(buckets), store.bucket_keys, store.day_col, min_gap_days)


def refresh_status(store: DayStore, buckets: Sequence[int] | None, min_gap_days: int = 30) -> None:
    """Bring the dimension and the ever-closed counts of ``buckets`` up to date with the
    stored days (all buckets when ``None``)."""
    if buckets is not None and not buckets:
        return
    history = _history(store, buckets, min_gap_days)
    store.write_derived(DIMENSION, history, buckets)
    written = store.read_derived(DIMENSION, history.schema, buckets)
    # A bucket whose entities are all open again must overwrite its old count with 0.
    closed = F.when(F.col("status") == CLOSED, F.struct(*store.keys))
    counts = written.groupBy(BUCKET).agg(F.count_distinct(closed).alias("n_entities")).select("n_entities", BUCKET)
    overwrite_partitions(counts, store.derived_path(CLOSED_COUNTS), [BUCKET], whole=buckets is None)


def refresh_spans(store: DayStore, buckets: Sequence[int] | None, min_gap_days: int = 30) -> None:
    """Bring the trading spans of ``buckets`` up to date (all buckets when ``None``)."""
    if buckets is None or buckets:
        store.write_derived(SPANS, _spans(store, buckets, min_gap_days), buckets)


def current_dimension(store: DayStore) -> DataFrame:
    return store.read_derived(DIMENSION, _history(store, None).schema).drop(BUCKET)


def ever_closed_total(store: DayStore) -> DataFrame:
    """One row, ``n_entities``: the sum of the per-bucket counts (at most ``n_buckets`` rows)."""
    return store.read_derived(CLOSED_COUNTS, _COUNTS).agg(
        F.coalesce(F.sum("n_entities"), F.lit(0)).cast("bigint").alias("n_entities"))


def current_spans(store: DayStore) -> DataFrame:
    return store.read_derived(SPANS, _spans(store, None).schema).drop(BUCKET)
