"""Closures against plans and payments, quarterly movements, survival, calendars and silences."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from idlespan.operators import (
    calendar_days, covered_days, merge_calendars, overlapping, overlaps_of_disjoint, status_history, year_calendars)
from idlespan.operators.ranks import saved_in_order, with_position, with_previous_value
from idlespan.plans import calendars, closures, sql_statement, transactions
from tests.conftest import assert_same_rows, duckdb_rows, rows_of

JOBS = [
    (closures, "shop_movements_by_quarter"),
    (closures, "closures_against_plans"),
    (closures, "closures_reported_against_paid"),
    (closures, "open_period_survival"),
    (calendars, "shop_year_calendars"),
    (transactions, "payment_silences"),
]
DAY0 = dt.date(2021, 12, 20)
PERIODS = "shop_id bigint, valid_from date, valid_to date"


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, module, name):
    tables = request.getfixturevalue(folder)
    assert_same_rows(getattr(module, name)(spark, tables), tables, sql_statement(name))


EXACT_SPANS = """
WITH days AS (SELECT DISTINCT shop_id, trans_date AS day FROM shop_daily WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL),
closures AS (SELECT * FROM (SELECT shop_id, lag(day) OVER (PARTITION BY shop_id ORDER BY day) + 1 AS a, day - 1 AS b FROM days) WHERE b - a >= 28),
closed AS (SELECT DISTINCT shop_id, q_start FROM closures JOIN report_quarters ON a < q_start + INTERVAL 3 MONTH AND b >= q_start)
SELECT f.q_start AS q_from, t.q_start AS q_to, count(DISTINCT c.shop_id) AS n
FROM report_quarters f JOIN report_quarters t ON f.q_start <= t.q_start LEFT JOIN closed c ON c.q_start BETWEEN f.q_start AND t.q_start
GROUP BY ALL"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shops_closed_in_spans_of_quarters(spark, request, folder):
    tables = request.getfixturevalue(folder)
    _, exact = duckdb_rows(tables, EXACT_SPANS)
    exact = {r[:2]: r[2] for r in exact}
    found = {r[:2]: r[2] for r in rows_of(closures.shops_closed_in_span_approx(spark, tables))}
    assert found.keys() == exact.keys() and len(found) == 36
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_a_quarter_without_closures_counts_none(spark):
    shops = spark.createDataFrame([(i % 40_000, dt.date(2022, 1 + 3 * (i % 2), 1)) for i in range(80_000)], "shop_id bigint, q_start date")
    sketches = shops.groupBy("q_start").agg(F.theta_sketch_agg("shop_id", closures.SKETCH_SIZE).alias("shops"))
    empty = spark.createDataFrame([(dt.date(2022, 7, 1), None)], "q_start date, shops binary")
    found = {(r[0].month, r[1].month): r[2] for r in closures.shops_closed_in_spans(sketches.unionByName(empty)).collect()}
    assert found[7, 7] == 0.0 and len(found) == 6
    assert found[1, 7] == found[1, 4] == pytest.approx(40_000, rel=0.05) and found[1, 1] == pytest.approx(20_000, rel=0.05)


def disjoint_periods(rng: random.Random, shops: int) -> list[tuple]:
    rows = []
    for shop in range(shops):
        day = rng.randrange(20)
        for _ in range(rng.randrange(6)):
            end = day + rng.randrange(50)
            rows.append((shop, DAY0 + dt.timedelta(days=day), DAY0 + dt.timedelta(days=end)))
            day = end + 1 + rng.randrange(20)
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_overlaps_equal_all_pairs_compared(spark, seed):
    rng = random.Random(seed)
    left, right = disjoint_periods(rng, 40), disjoint_periods(rng, 40)
    pairs = {(a[0], *a[1:], *b[1:]) for a in left for b in right if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]}
    alone = {(*a, None, None) for a in left if not any(p[:3] == a for p in pairs)}
    alone |= {(b[0], None, None, *b[1:]) for b in right if not any((p[0], *p[3:]) == b for p in pairs)}
    found = [tuple(r) for r in overlaps_of_disjoint(spark.createDataFrame(left, PERIODS), spark.createDataFrame(right, PERIODS), "shop_id").collect()]
    assert len(found) == len(set(found)) and set(found) == pairs | alone

    plans = right + [(s, f - dt.timedelta(days=9), t) for s, f, t in right] + [(None, DAY0, DAY0), (1, None, DAY0), (1, DAY0, None), (1, DAY0, DAY0 - dt.timedelta(days=1))]
    joined = overlapping(spark.createDataFrame(left, PERIODS), spark.createDataFrame(plans, "shop_id bigint, p_from date, p_to date"),
                         "shop_id", ("valid_from", "valid_to"), ("p_from", "p_to"))
    wanted = sorted((*a, *b[1:]) for a in left for b in plans if a[0] == b[0] and b[1] and b[2] and b[1] <= b[2] and a[1] <= b[2] and b[1] <= a[2])
    assert sorted(map(tuple, joined.collect())) == wanted
    parts = joined.select("shop_id", "valid_from", F.greatest("valid_from", "p_from").alias("a"), F.least("valid_to", "p_to").alias("b"))
    days = {}
    for shop, start, end, p_from, p_to in wanted:
        held = days.setdefault((shop, start), (set(), []))
        held[1].append(p_from)
        held[0].update(range(max(start, p_from).toordinal(), min(end, p_to).toordinal() + 1))
    assert {(r.shop_id, r.valid_from): (r.n_days, r.n_parts) for r in covered_days(parts, ["shop_id", "valid_from"], "a", "b").collect()} == {
        k: (len(d), len(p)) for k, (d, p) in days.items()}


def test_overlaps_need_no_join(spark):
    rows = spark.createDataFrame([], PERIODS)
    plan = overlaps_of_disjoint(rows, rows, "shop_id")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_calendars_give_the_history_back(spark):
    rng = random.Random(2)
    rows = [(shop, dt.date(2019, 12, 1) + dt.timedelta(days=rng.randrange(900)), rng.randrange(3)) for shop in range(20) for _ in range(25)]
    rows += [(1, dt.date(2020, 12, 31), 0), (1, dt.date(2021, 12, 31), 0), (1, dt.date(2021, 1, 1), 1)]
    log = spark.createDataFrame(rows, "shop_id bigint, activity_date date, load int")
    loads = [year_calendars(log.where(F.col("load") == i), "shop_id") for i in (2, 0, 1, 0)]  # in any order, one twice
    merged = merge_calendars(loads[0].unionByName(loads[1]).unionByName(loads[2]).unionByName(loads[3]), "shop_id")
    days = log.select("shop_id", "activity_date").distinct()
    assert rows_of(calendar_days(merged, "shop_id")) == rows_of(days)
    assert rows_of(status_history(calendar_days(merged, "shop_id"), "shop_id")) == rows_of(status_history(days, "shop_id"))


def test_a_load_sent_again_replaces_its_calendars(spark, tmp_path):
    target = str(tmp_path / "calendars")
    at = lambda month: dt.datetime(2022, month, 3, tzinfo=dt.timezone.utc)
    rows = [(1, dt.date(2022, 1, 2), at(1)), (1, dt.date(2022, 1, 3), at(2)), (2, dt.date(2022, 1, 3), at(2))]
    frame = lambda r: spark.createDataFrame(r, "shop_id bigint, trans_date date, reported_at timestamp")
    calendars.save_load_calendars(frame(rows), target)
    calendars.save_load_calendars(frame(rows[1:2]), target)  # February again, without shop 2
    assert rows_of(calendar_days(calendars.saved_calendars(spark, target), "shop_id")) == rows_of(frame(rows[:2]).select("shop_id", "trans_date"))


def test_a_hot_group_is_spread_and_keeps_its_order(spark, tmp_path):
    """One entity has nine of ten rows: no task holds it whole, and values and positions equal a plain window's."""
    rng = random.Random(5)
    rows = [(rng.choice([7] * 9 + [1, 2]), rng.randrange(3000), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "k bigint, v bigint, i bigint")
    placed = saved_in_order(df, str(tmp_path / "placed"), ["v", "i"], "k")
    assert max(r["count"] for r in placed.groupBy("_task").count().collect()) < 2000
    order = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    before = {r[2]: (p[1] if p and p[0] == r[0] else None) for p, r in zip([None, *order], order)}
    assert {r.i: r.before for r in with_previous_value(placed, "k", "v", "before").collect()} == before
    seen: dict[int, int] = {}
    position = {r[2]: seen.update({r[0]: seen.get(r[0], -1) + 1}) or seen[r[0]] for r in order}
    found = with_position(placed, "k").collect()
    assert {r.i: r.position for r in found} == position and all(r.rows == seen[r.k] + 1 for r in found)
