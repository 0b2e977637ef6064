"""The physical plans have the shape the operators are designed for."""

from __future__ import annotations

import datetime as dt

from idlespan.operators import count_in_status_at, status_as_of, status_history
from idlespan.plans import shop_daily, shops, transactions
from idlespan.plans.maintenance import daily_rows, load_days, shop_store


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_reads_two_columns_and_runs_in_the_jvm(spark, sf001):
    plan = plan_of(shop_daily.shop_history(spark, sf001))
    assert "ReadSchema: struct<shop_id:bigint,trans_date:date>" in plan
    assert "PushedFilters: [IsNotNull(shop_id), IsNotNull(trans_date)]" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # Days are de-duplicated by (shop, day) before they move, then moved once more by shop.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in plan and "NestedLoopJoin" not in plan


def test_load_time_bound_reaches_the_scan(spark, sf001):
    plan = plan_of(shop_daily.status_history_as_reported(spark, sf001))
    assert "LessThan(reported_at,2022-07-01" in plan.replace(" ", "")


def test_payment_clock_bound_reaches_the_scan(spark, sf001):
    plan = plan_of(transactions.shop_status_from_transactions(spark, sf001))
    assert "GreaterThanOrEqual(txn_ts,2000-01-01" in plan.replace(" ", "")
    assert "ReadSchema: struct<shop_id:bigint,txn_ts:timestamp_ntz>" in plan


def test_counts_on_dates_need_no_join(spark, sf001):
    counts = shop_daily.shops_open_at_quarter_start(spark, sf001)
    plan = plan_of(counts)
    assert "Join" not in plan
    # The history is built once: one scan of the daily table.
    assert plan.count("FileScan parquet") == 2


def test_lookup_joins_on_months_and_agrees_with_the_counts(spark, sf001):
    history = shop_daily.shop_history(spark, sf001)
    calendar = spark.createDataFrame(
        [(dt.date(2021, 1, 1) + dt.timedelta(days=i),) for i in range(0, 800, 3)], "day date")
    found = status_as_of(history, calendar, "day")
    assert "[_month" in plan_of(found)
    counts = count_in_status_at(history, calendar, "day", statuses=("open", "closed"), by_status=True)
    pairs = found.groupBy("day", "status").count()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, pairs.collect()))


def test_store_refresh_shuffles_once(spark, sf001, tmp_path):
    store = shop_store(spark, str(tmp_path / "store"), n_buckets=4)
    store.add(load_days(daily_rows(spark, sf001)), "all")
    history = status_history(store.days([0, 1]), store.bucket_keys, store.day_col)
    plan = plan_of(history)
    assert plan.count("Exchange ") == 1 and "direct_shuffle_partition_id(bucket" in plan


def test_each_input_table_is_scanned_once(spark, sf001):
    for job in (shop_daily.open_shops_daily, shop_daily.shops_open_at_quarter_start, shops.declared_closure_check):
        plan = plan_of(job(spark, sf001))
        assert plan.count("shop_daily.parquet") <= 1, job.__name__
