"""Turning raw tables into activity logs: one row per entity and active day.

An activity log has a key column (or several) and one ``date`` column. Whatever the
source measures (transactions, payments, shipments) is dropped: a row is activity, even
when its count is zero or NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlespan.functions.dates import as_date

# Payments dated before this day come from a broken till clock and are not activity.
FIRST_VALID_PAYMENT_DAY = dt.date(2000, 1, 1)


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def activity_log(
    df: DataFrame,
    key: str | Sequence[str],
    date: str,
    key_name: str | None = None,
    date_name: str = "activity_date",
) -> DataFrame:
    """Typed ``(key, day)`` pairs from any table; rows with a NULL key or day are dropped.

    ``key`` is one column or several (then ``key_name`` does not apply). Repeated rows are
    kept, so the result is a multiset. ``date`` may be a date, a timestamp (its calendar
    date is used) or ISO text (a value that is not a date is dropped).
    """
    ks = _keys(key)
    names = [key_name or ks[0]] if len(ks) == 1 else ks
    usable = F.col(ks[0]).isNotNull()
    for k in [*ks[1:], date]:
        usable = usable & F.col(k).isNotNull()
    # Text dates are parsed without raising under ANSI mode: a malformed one becomes NULL
    # and its row is dropped like a row without a date.
    text = isinstance(df.schema[date].dataType, T.StringType)
    day: Column = F.try_to_date(F.col(date)) if text else as_date(date)
    return (
        df.where(usable)
        .select(*[F.col(k).alias(n) for k, n in zip(ks, names)], day.alias(date_name))
        .where(F.col(date_name).isNotNull())
    )


def trading_days(log: DataFrame, keys: str | Sequence[str], day_col: str = "activity_date") -> DataFrame:
    """Distinct ``(keys, day)`` pairs of an activity log.

    Planned as a partial aggregate before the shuffle, so an entity with billions of
    rows ships at most one row per day from each task. Everything downstream works on
    these pairs, whose number per entity is bounded by the days in the log's span.
    """
    return log.select(*_keys(keys), day_col).distinct()


def payment_activity(
    transactions: DataFrame,
    key: str = "shop_id",
    ts: str = "txn_ts",
    txn_id: str = "txn_id",
    first_valid_day: dt.date = FIRST_VALID_PAYMENT_DAY,
    date_name: str = "trans_date",
) -> DataFrame:
    """Daily activity from card payments: ``key, trans_date, n_trans``.

    ``n_trans`` counts distinct payment ids, so a payment delivered twice counts once.
    Refunds and payments without an amount still count. The day is the wall-clock date
    of ``ts``; days before ``first_valid_day`` are clock errors and are dropped (the
    bound is pushed to the Parquet scan).
    """
    first_valid_ts = dt.datetime.combine(first_valid_day, dt.time())
    return (
        transactions.where(F.col(key).isNotNull() & (F.col(ts) >= F.lit(first_valid_ts).cast(
            transactions.schema[ts].dataType)))
        .select(F.col(key), as_date(ts).alias(date_name), F.col(txn_id))
        .groupBy(key, date_name)
        .agg(F.count_distinct(txn_id).alias("n_trans"))
    )


def payment_days(
    transactions: DataFrame,
    key: str = "shop_id",
    ts: str = "txn_ts",
    first_valid_day: dt.date = FIRST_VALID_PAYMENT_DAY,
    date_name: str = "activity_date",
) -> DataFrame:
    """Distinct ``(key, day)`` pairs with at least one payment.

    Copies of a payment fall on the same day, so no deduplication by payment id is needed.
    """
    first_valid_ts = dt.datetime.combine(first_valid_day, dt.time())
    log = activity_log(
        transactions.where(F.col(ts) >= F.lit(first_valid_ts).cast(transactions.schema[ts].dataType)),
        key, ts, date_name=date_name,
    )
    return trading_days(log, key, date_name)
