"""Maintained tables: merges and streams end where a batch build over all rows ends."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from idlespan.operators import count_entities_with_gap, status_history, trading_spans
from idlespan.plans.maintenance import build_dimension, build_from_loads, load_days, merge_load, shop_store
from idlespan.sinks.day_store import DayStore
from idlespan.streaming import maintained
from idlespan.sources.activity import activity_log, trading_days
from idlespan.sources.tables import SHOP_DAILY, SHOP_TRANSACTIONS
from idlespan.streaming import (
    current_dimension,
    current_spans,
    ever_closed_total,
    maintain,
    read_stream,
    refresh_status,
)
from idlespan.streaming.activity_stream import (
    daily_summary_days,
    run_spans_stream,
    run_status_stream,
    status_refresh,
)

BASE = dt.date(2022, 1, 1)
LOADED = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def daily_rows(seed: int, n_shops: int = 30):
    """Daily summary rows; about a tenth arrive 2 to 90 days late, some twice, some NULL."""
    rng = random.Random(seed)
    rows = []
    for shop in range(n_shops):
        day = rng.randrange(0, 20)
        while day < 300:
            late = rng.choice([0] * 9 + [rng.randrange(2, 90)])
            rows.append((shop, BASE + dt.timedelta(days=day), rng.choice([None, 0, 5]),
                         LOADED + dt.timedelta(days=day + 1 + late)))
            if rng.random() < 0.05:
                rows.append(rows[-1])
            day += rng.choice([1, 1, 2, 3, 29, 30, 31, 60])
    rows.append((None, BASE, 1, LOADED))
    rows.append((1, None, 1, LOADED))
    return rows


def batch_history(df):
    return status_history(trading_days(activity_log(df, "shop_id", "trans_date"), "shop_id"), "shop_id")


def as_set(df):
    return {tuple(r) for r in df.select("shop_id", "status", "valid_from", "valid_to").collect()}


def test_merge_equals_full_build_and_touches_only_new_buckets(spark, tmp_path):
    df = spark.createDataFrame(daily_rows(7), SHOP_DAILY)
    cutoff = F.lit(LOADED + dt.timedelta(days=200))
    store = shop_store(spark, str(tmp_path / "store"), n_buckets=8)
    build_dimension(store, df.where(F.col("reported_at") < cutoff), "first")
    dimension_dir = tmp_path / "store" / "dimension"
    before = {p.name: sorted(os.listdir(p)) for p in dimension_dir.iterdir() if p.name.startswith("bucket=")}

    late = df.where(F.col("reported_at") >= cutoff)
    touched = merge_load(store, late, "second")
    after = {p.name: sorted(os.listdir(p)) for p in dimension_dir.iterdir() if p.name.startswith("bucket=")}
    for bucket, files in before.items():
        if int(bucket.split("=")[1]) not in touched:
            assert after[bucket] == files
    expected = as_set(batch_history(df))
    assert as_set(current_dimension(store)) == expected

    # Merging the same load again changes nothing.
    merge_load(store, late, "second")
    assert as_set(current_dimension(store)) == expected


def land(spark, rows, schema, order_col, landing, parts):
    """Append rows to the landing folder in ``parts`` slices of increasing ``order_col``."""
    df = spark.createDataFrame(rows, schema)
    position = schema.fieldNames().index(order_col)
    bounds = sorted(r[position] for r in rows)
    cuts = [bounds[len(bounds) * i // parts] for i in range(1, parts)] + [None]
    low = None
    for high in cuts:
        part = df
        if low is not None:
            part = part.where(F.col(order_col) >= F.lit(low))
        if high is not None:
            part = part.where(F.col(order_col) < F.lit(high))
        part.write.mode("append").parquet(landing)
        low = high
        yield


@pytest.mark.parametrize("seed", [3])
def test_status_stream_resumes_and_ends_at_batch_result(spark, tmp_path, seed):
    rows = daily_rows(seed)
    store = DayStore(spark, str(tmp_path / "store"), ["shop_id"], "activity_date", n_buckets=4)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    for _ in land(spark, rows, SHOP_DAILY, "reported_at", landing, 4):
        run_status_stream(spark, landing, SHOP_DAILY, store, checkpoint)
    # Nothing new has arrived: a restart must not change anything.
    run_status_stream(spark, landing, SHOP_DAILY, store, checkpoint)
    df = spark.createDataFrame(rows, SHOP_DAILY)
    expected = {(s, st, f, t) for s, st, f, t in as_set(batch_history(df))}
    assert {(s, st, f, t) for s, st, f, t in as_set(current_dimension(store))} == expected
    days = trading_days(activity_log(df, "shop_id", "trans_date"), "shop_id")
    assert ever_closed_total(store).collect()[0][0] == count_entities_with_gap(days, "shop_id").collect()[0][0]


def test_late_row_that_fills_a_gap_reopens_the_shop(spark, tmp_path):
    store = DayStore(spark, str(tmp_path / "store"), ["shop_id"], "activity_date", n_buckets=2)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    first = [(1, dt.date(2022, 1, 1), 1, LOADED), (1, dt.date(2022, 2, 15), 1, LOADED)]
    late = [(1, dt.date(2022, 1, 25), 1, LOADED + dt.timedelta(days=80))]
    for _ in land(spark, first, SHOP_DAILY, "reported_at", landing, 1):
        run_status_stream(spark, landing, SHOP_DAILY, store, checkpoint)
    assert ever_closed_total(store).collect()[0][0] == 1
    for _ in land(spark, late, SHOP_DAILY, "reported_at", landing, 1):
        run_status_stream(spark, landing, SHOP_DAILY, store, checkpoint)
    assert ever_closed_total(store).collect()[0][0] == 0
    assert as_set(current_dimension(store)) == {(1, "open", dt.date(2022, 1, 1), dt.date(9999, 12, 31))}


def test_spans_stream_ends_at_batch_result(spark, tmp_path):
    rng = random.Random(5)
    rows = []
    for txn in range(400):
        shop = rng.choice([101, 101, 101, 7, 8, None])
        ts = dt.datetime(2022, 1, 1) + dt.timedelta(days=rng.choice([0, 3, 40, 41, 90, 200]), hours=rng.randrange(24))
        if rng.random() < 0.05:
            ts = dt.datetime(1970, 1, 1, 3)
        ingested = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=rng.randrange(0, 230))
        row = (txn, shop, ts, None, "EUR", "online", None, None, ingested)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row)
    store = DayStore(spark, str(tmp_path / "store"), ["shop_id"], "activity_date", n_buckets=2)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    for _ in land(spark, rows, SHOP_TRANSACTIONS, "ingested_at", landing, 3):
        run_spans_stream(spark, landing, SHOP_TRANSACTIONS, store, checkpoint)
    df = spark.createDataFrame(rows, SHOP_TRANSACTIONS).where(F.col("txn_ts") >= F.lit(dt.datetime(2000, 1, 1)))
    days = trading_days(activity_log(df, "shop_id", "txn_ts"), "shop_id")
    expected = {tuple(r) for r in trading_spans(days, "shop_id").collect()}
    assert {tuple(r) for r in current_spans(store).select(
        "shop_id", "span_start", "span_end", "n_days").collect()} == expected


def test_store_refuses_another_bucket_count(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.date(2022, 1, 1), 1, LOADED)], SHOP_DAILY)
    build_dimension(shop_store(spark, str(tmp_path / "store"), n_buckets=4), rows, "first")
    with pytest.raises(ValueError):
        merge_load(shop_store(spark, str(tmp_path / "store"), n_buckets=8), rows, "second")


def test_stream_survives_a_failed_batch(spark, tmp_path):
    """A batch that fails after its days were stored is replayed on restart and counted once."""
    rows = daily_rows(11, n_shops=12)
    store = DayStore(spark, str(tmp_path / "store"), ["shop_id"], "activity_date", n_buckets=3)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    refresh = status_refresh()
    failures = []

    def refresh_failing_once(store_, buckets, load_id):
        if not failures:
            failures.append(buckets)
            raise RuntimeError("lost the job after the days were written")
        refresh(store_, buckets, load_id)

    parts = land(spark, rows, SHOP_DAILY, "reported_at", landing, 3)
    next(parts)
    query = maintain(read_stream(spark, landing, SHOP_DAILY), store, daily_summary_days(), refresh_failing_once,
                     checkpoint)
    with pytest.raises(Exception):
        query.awaitTermination()
    assert failures
    for _ in parts:
        pass
    maintain(read_stream(spark, landing, SHOP_DAILY), store, daily_summary_days(), refresh, checkpoint
             ).awaitTermination()
    df = spark.createDataFrame(rows, SHOP_DAILY)
    assert as_set(current_dimension(store)) == as_set(batch_history(df))


def test_compacted_store_rebuilds_the_same_dimension(spark, tmp_path):
    df = spark.createDataFrame(daily_rows(13, n_shops=10), SHOP_DAILY)
    store = shop_store(spark, str(tmp_path / "store"), n_buckets=4)
    build_dimension(store, df.where(F.col("reported_at") < F.lit(LOADED + dt.timedelta(days=100))), "a")
    merge_load(store, df.where(F.col("reported_at") >= F.lit(LOADED + dt.timedelta(days=100))), "b")
    compacted = store.compact_into(str(tmp_path / "compacted"))
    refresh_status(compacted, None)
    assert as_set(current_dimension(compacted)) == as_set(current_dimension(store))
    loads = {p.name for p in (tmp_path / "compacted" / "days").glob("load_id=*")}
    assert loads == {"load_id=compacted"}


def test_in_order_loads(spark, tmp_path):
    rows = daily_rows(17, n_shops=10)
    on_time = [r for r in rows if r[1] is None or r[3] - LOADED <= dt.timedelta(days=r[1].toordinal() - BASE.toordinal() + 1)]
    df = spark.createDataFrame(on_time, SHOP_DAILY)
    split = LOADED + dt.timedelta(days=150)
    store = shop_store(spark, str(tmp_path / "store"), n_buckets=4)
    build_dimension(store, df.where(F.col("reported_at") < F.lit(split)), "first")
    merge_load(store, df.where(F.col("reported_at") >= F.lit(split)), "second")
    assert as_set(current_dimension(store)) == as_set(batch_history(df))


def test_replay_after_a_crash_after_the_dimension_was_written(spark, tmp_path, monkeypatch):
    df = spark.createDataFrame(daily_rows(19, n_shops=12), SHOP_DAILY)
    split = LOADED + dt.timedelta(days=120)
    store = shop_store(spark, str(tmp_path / "store"), n_buckets=4)
    build_dimension(store, df.where(F.col("reported_at") < F.lit(split)), "first")
    original = maintained.overwrite_partitions
    crashed = []

    def crash_on_counts(frame, path, partition_by, **options):
        if path.endswith(maintained.CLOSED_COUNTS) and not crashed:
            crashed.append(path)
            raise RuntimeError("lost the driver after the dimension was written")
        original(frame, path, partition_by, **options)

    monkeypatch.setattr(maintained, "overwrite_partitions", crash_on_counts)
    later = df.where(F.col("reported_at") >= F.lit(split))
    with pytest.raises(RuntimeError):
        merge_load(store, later, "second")
    merge_load(store, later, "second")
    assert crashed
    assert as_set(current_dimension(store)) == as_set(batch_history(df))
    days = trading_days(activity_log(df, "shop_id", "trans_date"), "shop_id")
    assert ever_closed_total(store).collect()[0][0] == count_entities_with_gap(days, "shop_id").collect()[0][0]


def test_few_late_entities_are_recomputed(spark, tmp_path):
    first = [(shop, BASE + dt.timedelta(days=d), 1, LOADED) for shop in range(12) for d in range(0, 100, 3)]
    # Shop 1 and 2 get a late day that fills a gap; shop 3 gets a day it already had.
    gaps = [(shop, BASE + dt.timedelta(days=d), 1, LOADED) for shop in (1, 2) for d in (140, 200)]
    later = [(shop, BASE + dt.timedelta(days=d), 1, LOADED + dt.timedelta(days=300))
             for shop in range(12) for d in range(230, 260, 2)]
    late = [(1, BASE + dt.timedelta(days=170), 1, LOADED + dt.timedelta(days=300)),
            (2, BASE + dt.timedelta(days=115), 1, LOADED + dt.timedelta(days=300)),
            (3, BASE + dt.timedelta(days=3), 1, LOADED + dt.timedelta(days=300))]
    store = shop_store(spark, str(tmp_path / "store"), n_buckets=2)
    build_dimension(store, spark.createDataFrame(first + gaps, SHOP_DAILY), "first")
    merge_load(store, spark.createDataFrame(later + late, SHOP_DAILY), "second")
    everything = spark.createDataFrame(first + gaps + later + late, SHOP_DAILY)
    assert as_set(current_dimension(store)) == as_set(batch_history(everything))


def test_load_sent_again_without_a_shop(spark, tmp_path):
    """Days that a corrected load withdraws leave the dimension, whichever buckets they were in."""
    first = [(shop, BASE + dt.timedelta(days=d), 1, LOADED) for shop in range(6) for d in (0, 10)]
    sent = [(shop, BASE + dt.timedelta(days=80), 1, LOADED) for shop in range(6)]
    corrected = [row for row in sent if row[0] != 2]
    store = shop_store(spark, str(tmp_path / "store"), n_buckets=16)
    build_dimension(store, spark.createDataFrame(first, SHOP_DAILY), "first")
    merge_load(store, spark.createDataFrame(sent, SHOP_DAILY), "month")
    merge_load(store, spark.createDataFrame(corrected, SHOP_DAILY), "month")
    assert as_set(current_dimension(store)) == as_set(batch_history(spark.createDataFrame(first + corrected, SHOP_DAILY)))


def test_store_without_rows(spark, tmp_path):
    nothing = spark.createDataFrame([], SHOP_DAILY)
    store = shop_store(spark, str(tmp_path / "store"))
    build_dimension(store, nothing, "first")
    merge_load(store, nothing, "second")
    assert current_dimension(store).count() == 0 and ever_closed_total(store).first()[0] == 0


def bucket_files(store) -> dict[str, list[str]]:
    folder = os.path.join(store.root, "dimension")
    return {b: sorted(os.listdir(os.path.join(folder, b))) for b in os.listdir(folder) if b.startswith("bucket=")}


def test_corrected_load_rewrites_only_the_buckets_it_changes(spark, tmp_path):
    rows = spark.createDataFrame(daily_rows(12, n_shops=60), SHOP_DAILY)
    store = shop_store(spark, str(tmp_path / "store"), n_buckets=16)
    build_from_loads(store, rows)
    assert as_set(current_dimension(store)) == as_set(batch_history(rows))
    load = F.date_format("reported_at", "yyyy-MM") == "2022-04"
    # Made-up correction: shops 3 and 4 are withdrawn from April's load, and shop 5 gains a day.
    gained = spark.createDataFrame([(5, BASE + dt.timedelta(days=400), 1, LOADED)], SHOP_DAILY)
    corrected = rows.where(load & ~F.col("shop_id").isin(3, 4)).unionByName(gained)
    before = bucket_files(store)
    touched = merge_load(store, corrected, "2022-04")
    after = bucket_files(store)
    assert 1 <= len(touched) <= 3
    assert {b for b in before if before[b] != after.get(b)} == {f"bucket={b}" for b in touched}
    expected = as_set(batch_history(rows.where(~load).unionByName(corrected)))
    assert as_set(current_dimension(store)) == expected
    assert merge_load(store, corrected, "2022-04") == [] and bucket_files(store) == after
    assert as_set(current_dimension(store)) == expected


def test_corrected_load_after_a_stop_part_way(spark, tmp_path):
    """The load was replaced, but the job stopped before the dimension followed: the next attempt rebuilds every bucket."""
    rows = spark.createDataFrame(daily_rows(13), SHOP_DAILY)
    store = shop_store(spark, str(tmp_path / "store"), n_buckets=4)
    build_dimension(store, rows, "all")
    fewer = rows.where(F.col("shop_id") % 3 != 0)
    assert store.add(load_days(fewer), "all")
    assert merge_load(store, fewer, "all") is None
    assert as_set(current_dimension(store)) == as_set(batch_history(fewer))
