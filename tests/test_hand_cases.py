"""Small hand-made logs that pin the boundaries of the history rules.

Threshold 30; dates are month-day in 2024, a leap year; ``END`` is 9999-12-31.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from idlespan.functions.dates import END_DATE as END
from idlespan.operators import (
    count_entities_with_gap,
    count_ever_in_status,
    count_in_status_at,
    counts_over_time,
    day_span,
    estimate_entities_with_gap,
    observed_status_spans,
    quarter_calendar,
    quarter_starts,
    status_history,
)
from idlespan.sources.activity import activity_log, trading_days


def d(md: str) -> dt.date:
    return dt.date.fromisoformat(f"2024-{md}")


# (entity, day, n_events); entity 7's middle row has zero events and still counts.
ROWS = [
    (1, "01-10", 5),
    (2, "01-01", 1), (2, "01-30", 1),
    (3, "01-01", 1), (3, "01-31", 1),
    (4, "01-01", 1), (4, "01-05", 1), (4, "03-01", 1), (4, "05-01", 1), (4, "05-02", 1),
    (5, "02-01", 1), (5, "02-01", 1), (5, "04-01", 2), (5, "04-01", 2),
    (6, "03-20", 1), (6, "04-01", 1), (6, "06-01", 1),
    (7, "01-01", 3), (7, "01-21", 0), (7, "02-10", 4),
]

HISTORY = {
    (1, "open", d("01-10"), END),
    (2, "open", d("01-01"), END),
    (3, "open", d("01-01"), d("01-01")), (3, "closed", d("01-02"), d("01-30")), (3, "open", d("01-31"), END),
    (4, "open", d("01-01"), d("01-05")), (4, "closed", d("01-06"), d("02-29")),
    (4, "open", d("03-01"), d("03-01")), (4, "closed", d("03-02"), d("04-30")), (4, "open", d("05-01"), END),
    (5, "open", d("02-01"), d("02-01")), (5, "closed", d("02-02"), d("03-31")), (5, "open", d("04-01"), END),
    (6, "open", d("03-20"), d("04-01")), (6, "closed", d("04-02"), d("05-31")), (6, "open", d("06-01"), END),
    (7, "open", d("01-01"), END),
}

OBSERVED = {
    (1, "open", d("01-10"), END),
    (2, "open", d("01-01"), END),
    (3, "open", d("01-01"), d("01-01")), (3, "closed", d("01-31"), END),
    (4, "open", d("01-01"), d("01-05")), (4, "closed", d("03-01"), d("05-01")), (4, "open", d("05-02"), END),
    (5, "open", d("02-01"), d("02-01")), (5, "closed", d("04-01"), END),
    (6, "open", d("03-20"), d("04-01")), (6, "closed", d("06-01"), END),
    (7, "open", d("01-01"), END),
}

SCHEMA = "entity_id bigint, day date, n_events bigint"


@pytest.fixture
def log(spark):
    rows = [(e, d(md), n) for e, md, n in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def days_of(df):
    return trading_days(activity_log(df, "entity_id", "day"), "entity_id")


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_history_rows(log):
    history = status_history(days_of(log), "entity_id")
    assert history.count() == 17
    assert as_set(history) == HISTORY


def test_null_keys_and_dates_change_nothing(spark, log):
    noisy = log.unionByName(spark.createDataFrame(
        [(None, d("03-01"), 1), (3, None, 1), (None, None, None)], SCHEMA))
    assert as_set(status_history(days_of(noisy), "entity_id")) == HISTORY


def test_row_order_does_not_matter(spark):
    shuffled = [(e, d(md), n) for e, md, n in reversed(ROWS)]
    df = spark.createDataFrame(shuffled, SCHEMA).repartition(5)
    assert as_set(status_history(days_of(df), "entity_id")) == HISTORY


def test_observed_spans(log):
    assert as_set(observed_status_spans(days_of(log), "entity_id")) == OBSERVED


def test_ever_closed_counts(log):
    days = days_of(log)
    assert count_entities_with_gap(days, "entity_id").collect()[0][0] == 4
    assert count_entities_with_gap(days, "entity_id", min_gap_days=31).collect()[0][0] == 3
    history = status_history(days, "entity_id")
    assert count_ever_in_status(history, "entity_id").collect()[0][0] == 4
    assert estimate_entities_with_gap(days, "entity_id").collect()[0][0] == 4.0


def test_open_counts_on_quarter_starts(spark, log):
    calendar = spark.createDataFrame(
        [(dt.date(2023, 10, 1),), (d("01-01"),), (d("04-01"),), (d("07-01"),)], "q_start date")
    counts = count_in_status_at(status_history(days_of(log), "entity_id"), calendar, "q_start")
    assert as_set(counts) == {(d("01-01"), 4), (d("04-01"), 6), (d("07-01"), 7)}
    filled = count_in_status_at(status_history(days_of(log), "entity_id"), calendar, "q_start", keep_zero=True)
    assert (dt.date(2023, 10, 1), 0) in as_set(filled)


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    days = days_of(empty)
    history = status_history(days, "entity_id")
    assert history.count() == 0
    assert count_entities_with_gap(days, "entity_id").collect()[0][0] == 0
    assert count_ever_in_status(history, "entity_id").collect()[0][0] == 0
    assert estimate_entities_with_gap(days, "entity_id").collect()[0][0] == 0.0
    calendar = spark.createDataFrame([(d("01-01"),)], "q_start date")
    assert count_in_status_at(history, calendar, "q_start").count() == 0


def test_threshold_below_two_is_rejected(log):
    with pytest.raises(ValueError):
        status_history(days_of(log), "entity_id", min_gap_days=1)


def test_closing_silence(spark, log):
    as_of = d("03-15")
    history = as_set(status_history(days_of(log), "entity_id", as_of=as_of))
    # Entity 7's last day is 02-10, 34 days before the as-of day: closed from 02-11 on.
    assert (7, "open", d("01-01"), d("02-10")) in history
    assert (7, "closed", d("02-11"), END) in history
    # Entity 1 has been silent since 01-10 and is closed too; entity 6 starts after as_of.
    assert (1, "closed", d("01-11"), END) in history
    assert not any(r[0] == 6 for r in history)
    # Entity 4's 03-01 is only 14 days before as_of: still open.
    assert (4, "open", d("03-01"), END) in history


def test_keys_of_several_columns(spark, log):
    two_keys = log.withColumn("region", F.lit("north"))
    days = trading_days(activity_log(two_keys, ["region", "entity_id"], "day"), ["region", "entity_id"])
    history = status_history(days, ["region", "entity_id"])
    assert {r[1:] for r in as_set(history)} == HISTORY


def test_quarter_calendar(spark):
    rows = [tuple(r) for r in quarter_calendar(spark, dt.date(2021, 2, 14), dt.date(2022, 10, 1)).collect()]
    assert rows[0] == ("Q1 2021", dt.date(2021, 1, 1))
    assert rows[-1] == ("Q4 2022", dt.date(2022, 10, 1))
    assert len(rows) == 8
    assert quarter_calendar(spark, dt.date(2022, 1, 1), dt.date(2021, 1, 1)).count() == 0


def test_text_dates_that_are_not_dates_are_dropped(spark):
    rows = [(1, "2024-01-01"), (1, "2024-02-31"), (1, "not a day"), (1, "2024-03-01")]
    df = spark.createDataFrame(rows, "entity_id bigint, day string")
    days = trading_days(activity_log(df, "entity_id", "day"), "entity_id")
    assert sorted(r[1] for r in days.collect()) == [d("01-01"), d("03-01")]


def test_quarter_starts_of_nothing(spark):
    empty = spark.createDataFrame([(None,)], "day date")
    assert quarter_starts(empty, "day").count() == 0
    one = spark.createDataFrame([(d("02-29"),), (None,)], "day date")
    assert [tuple(r) for r in quarter_starts(one, "day").collect()] == [("Q1 2024", d("01-01"))]


def test_day_counts_cover_every_day_of_the_span(spark, log):
    days = days_of(log)
    calendar = day_span(days, "activity_date")
    counts = {r[0]: r[1] for r in count_in_status_at(
        status_history(days, "entity_id"), calendar, "day", keep_zero=True).collect()}
    assert len(counts) == (d("06-01") - d("01-01")).days + 1
    # On 02-15 entities 1, 2, 3 and 7 are open; 4 and 5 are closed and 6 has not started.
    assert counts[d("02-15")] == 4


def test_counts_over_time_by_group(spark):
    end = dt.date(9999, 12, 31)
    rows = [
        (1, "kiosk", "open", d("01-01"), d("01-10"), None),
        (1, "kiosk", "closed", d("01-11"), d("02-19"), None),
        (1, "kiosk", "open", d("02-20"), end, d("03-01")),
        (2, "kiosk", "open", d("01-05"), end, d("02-25")),
        (3, None, "open", d("01-03"), end, d("01-03")),
    ]
    history = spark.createDataFrame(
        rows, "shop_id bigint, kind string, status string, valid_from date, valid_to date, last_day date")
    by_kind = {tuple(r) for r in counts_over_time(history, by=["kind"]).collect()}
    assert by_kind == {
        ("kiosk", 1, d("01-01"), d("01-04")), ("kiosk", 2, d("01-05"), d("01-10")),
        ("kiosk", 1, d("01-11"), d("02-19")), ("kiosk", 2, d("02-20"), end), (None, 1, d("01-03"), end)}
    in_all = {tuple(r) for r in counts_over_time(history, until_last_day=True).collect()}
    assert in_all == {
        (1, d("01-01"), d("01-02")), (2, d("01-03"), d("01-04")), (3, d("01-05"), d("01-10")),
        (2, d("01-11"), d("02-19")), (3, d("02-20"), d("03-01"))}
