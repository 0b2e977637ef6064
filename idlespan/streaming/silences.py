"""Trading spans and silences kept per entity in a stream's state, so that a batch costs what it brings.

For each entity the state holds the first and last day of its trading spans, and when each last day was reported: a few numbers, however
long the log. A day that arrives, late or not, can only extend or join spans. What changed is written as rows of the entity's
span ends, a folder for each micro-batch; a batch that Spark replays after a failure writes the same folder again. The latest
row of each span end then gives the open/closed history as well as alerts for entities that fell silent.

The stream moves each row to its entity's task, so it suits logs with about one row per entity and day. For payments, where
one shop may send most rows, ``maintain`` reduces each batch to days first.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from idlespan.functions.dates import CLOSED, END_DATE, OPEN, utc_date
from idlespan.operators.versions import Spans

_OUT = ("first_day", "last_day", "reported_on", "followed_on", "newest_day")
_STATE = "first array<int>, last array<int>, reported array<int>"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SpanEnds(StatefulProcessor):
    """Emits the span ends of an entity that a batch adds or changes, days as numbers from 1970.

    ``followed`` is the date on which a later day less than ``min_gap_days`` after the end was first reported; it is then no
    longer an end.
    """

    def __init__(self, key: str, min_gap_days: int) -> None:
        self.row, self.min_gap_days = Row(key, *_OUT), min_gap_days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("spans", _STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        arrived: dict[int, int] = {}
        for row in rows:
            arrived[row["_day"]] = min(row["_reported"], arrived.get(row["_day"], row["_reported"]))
        spans, reported = Spans(self.min_gap_days), {}
        if self.state.exists():
            first, last, dates = self.state.get()
            spans.first, spans.last, reported = list(first), list(last), dict(zip(last, dates))
        before, followed = dict(zip(spans.last, spans.first)), {}
        for day, date in sorted(arrived.items(), key=lambda a: (a[1], a[0])):
            ends = set(spans.last)
            spans.add(day)
            for end in ends.symmetric_difference(spans.last):
                if end in ends:
                    followed[end] = date
                else:
                    reported[end] = date
        now = dict(zip(spans.last, spans.first))
        self.state.update((spans.first, spans.last, [reported[e] for e in spans.last]))
        newest = max(arrived)
        for end, date in followed.items():
            yield self.row(*key, None, end, reported[end], date, newest)
        for end, start in now.items():
            if before.get(end) != start:
                yield self.row(*key, start, end, reported[end], None, newest)

    def close(self) -> None:
        pass


@contextmanager
def _rocks_db(spark: SparkSession) -> Iterator[None]:
    """State of this kind needs Spark's RocksDB store; other streams of the session keep theirs."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def run_silence_stream(
    rows: DataFrame, root: str, key: str = "shop_id", date: str = "trans_date", reported: str = "reported_at", min_gap_days: int = 30,
) -> None:
    """Take in all rows of a stream that have arrived, keep their span ends under ``root``, and stop.

    Rows without a key or date are ignored. Running it again with the same ``root`` resumes after the last finished batch.
    """
    known = (rows.where(F.col(key).isNotNull() & F.col(date).isNotNull())
             .select(key, F.unix_date(date).alias("_day"), F.unix_date(utc_date(reported)).alias("_reported")))
    out = T.StructType([rows.schema[key], *[T.StructField(n, T.IntegerType()) for n in _OUT]])

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/ends/batch={batch_id}")

    # A table without rows, for readers that come before any day has arrived.
    rows.sparkSession.createDataFrame([], out).write.mode("ignore").parquet(f"{root}/ends/batch=-1")
    with _rocks_db(rows.sparkSession):
        ends = known.groupBy(key).transformWithState(SpanEnds(key, min_gap_days), out, "Update", "None")
        (ends.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())


def span_ends(spark: SparkSession, root: str, key: str = "shop_id", key_type: str = "bigint") -> DataFrame:
    """The latest state of every day that ever ended a span: ``key, first_day, last_day, reported_on, followed_on``, and ``newest_day``, the
    latest day that any entity reported."""
    ends = spark.read.schema(f"`{key}` {key_type}, {', '.join(f'{n} int' for n in _OUT)}, batch bigint").parquet(f"{root}/ends")
    # In one batch an end may come and go, or be followed and nothing else: its followed row is the later one.
    latest = ends.groupBy(key, "last_day").agg(F.max_by(
        F.struct("first_day", "reported_on", "followed_on"), F.struct("batch", F.col("followed_on").isNotNull())).alias("end"))
    newest = ends.agg(F.max("newest_day").alias("newest_day"))  # one row
    return latest.join(F.broadcast(newest)).select(key, *[F.date_from_unix_date(c).alias(n) for c, n in (
        ("end.first_day", "first_day"), ("last_day", "last_day"), ("end.reported_on", "reported_on"), ("end.followed_on", "followed_on"),
        ("newest_day", "newest_day"))])


def history_of_spans(ends: DataFrame, key: str = "shop_id") -> DataFrame:
    """The open/closed history of each entity from its ``span_ends``: ``key, status, valid_from, valid_to``."""
    following = F.lead("first_day").over(Window.partitionBy(key).orderBy("last_day"))
    period = lambda status, start, end: F.struct(F.lit(status).alias("status"), start.alias("valid_from"), end.alias("valid_to"))
    reopens = F.col("_next").isNotNull()
    opened = period(OPEN, F.col("first_day"), F.when(reopens, F.col("last_day")).otherwise(F.lit(END_DATE)))
    closed = F.when(reopens, period(CLOSED, F.date_add("last_day", 1), F.date_sub("_next", 1)))
    return (ends.where(F.col("followed_on").isNull()).withColumn("_next", following)
            .select(key, F.inline(F.filter(F.array(opened, closed), lambda p: p.isNotNull()))))


def closure_alerts(ends: DataFrame, key: str = "shop_id", min_gap_days: int = 30) -> DataFrame:
    """Alerts for entities that fell silent, from ``span_ends``: ``key, last_day, alerted_on, withdrawn_on``.

    An alert is due ``min_gap_days`` after an entity's last day, or on the day on which that was reported, if later. It is raised unless a day less than
    ``min_gap_days`` after it had been reported by then, and withdrawn when one is reported later. Time passes with the days that any entity
    reports, so alerts also come for those that send nothing more.
    """
    due = F.greatest(F.date_add("last_day", min_gap_days), F.col("reported_on"))
    return (
        ends.where((F.date_add("last_day", min_gap_days) <= F.col("newest_day")) & (F.col("followed_on").isNull() | (F.col("followed_on") > due)))
        .select(key, "last_day", due.alias("alerted_on"), F.col("followed_on").alias("withdrawn_on"))
    )
