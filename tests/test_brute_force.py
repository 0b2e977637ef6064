"""Random logs checked against a day-by-day model written independently in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from idlespan.functions.dates import END_DATE
from idlespan.operators import (
    activity_gaps,
    closures_per_entity,
    collapse_runs,
    inactive_periods,
    observed_status_spans,
    status_history,
    status_runs,
    status_timeline,
    trading_spans,
)
from idlespan.operators.gaps import EXPANSION_CHUNK
from idlespan.sources.activity import trading_days

BASE = dt.date(2023, 12, 1)


def random_log(seed: int, n_entities: int = 25) -> list[tuple[int, dt.date]]:
    rng = random.Random(seed)
    rows = []
    for e in range(n_entities):
        day = rng.randrange(0, 40)
        for _ in range(rng.randrange(1, 25)):
            rows.append((e, BASE + dt.timedelta(days=day)))
            if rng.random() < 0.15:
                rows.append((e, BASE + dt.timedelta(days=day)))
            day += rng.choice([0, 1, 2, 5, 28, 29, 30, 31, 45, 90])
    rng.shuffle(rows)
    return rows


def model_history(days: list[dt.date], t: int) -> list[tuple[str, dt.date, dt.date]]:
    """Label every calendar day from the first to the last activity day, then merge runs."""
    active = set(days)
    first, last = min(active), max(active)
    labels = []
    prev_active = None
    day = first
    while day <= last:
        if day in active:
            labels.append((day, "open"))
            prev_active = day
        else:
            nxt = min(x for x in active if x > day)
            labels.append((day, "closed" if (nxt - prev_active).days >= t else "open"))
        day += dt.timedelta(days=1)
    periods = []
    for day, status in labels:
        if periods and periods[-1][0] == status:
            periods[-1][2] = day
        else:
            periods.append([status, day, day])
    periods[-1][2] = END_DATE
    return [tuple(p) for p in periods]


def model_observed(days: list[dt.date], t: int):
    ds = sorted(set(days))
    labels = [(ds[0], "open")] + [
        (b, "closed" if (b - a).days >= t else "open") for a, b in zip(ds, ds[1:])]
    runs = []
    for day, status in labels:
        if runs and runs[-1][0] == status:
            runs[-1][2] = day
        else:
            runs.append([status, day, day])
    runs[-1][2] = END_DATE
    return [tuple(r) for r in runs]


def by_entity(rows):
    out: dict[int, list[dt.date]] = {}
    for e, day in rows:
        out.setdefault(e, []).append(day)
    return out


@pytest.fixture(params=[1, 2, 3])
def case(request, spark):
    rows = random_log(request.param)
    df = spark.createDataFrame(rows, "entity_id bigint, activity_date date").repartition(3)
    return rows, df, trading_days(df, "entity_id")


@pytest.mark.parametrize("t", [2, 30, 31])
def test_history_matches_day_by_day_model(case, t):
    rows, _, days = case
    expected = {(e, *p) for e, ds in by_entity(rows).items() for p in model_history(ds, t)}
    got = {tuple(r) for r in status_history(days, "entity_id", min_gap_days=t).collect()}
    assert got == expected


def test_runs_route_equals_one_pass(case):
    _, df, days = case
    timeline = status_timeline(df, "entity_id", distinct=True)
    stepwise = collapse_runs(status_runs(timeline, "entity_id"), "entity_id")
    one_pass = status_history(days, "entity_id")
    assert Counter(map(tuple, stepwise.collect())) == Counter(map(tuple, one_pass.collect()))


def test_history_shape(case):
    """Periods are contiguous and alternate; g closures give 2g + 1 rows."""
    _, _, days = case
    history = status_history(days, "entity_id").collect()
    closures = Counter(r[0] for r in inactive_periods(days, "entity_id").collect())
    per_entity: dict[int, list] = {}
    for r in history:
        per_entity.setdefault(r[0], []).append(r)
    for e, periods in per_entity.items():
        periods.sort(key=lambda r: r[2])
        assert len(periods) == 2 * closures.get(e, 0) + 1
        for a, b in zip(periods, periods[1:]):
            assert a[1] != b[1]
            assert a[3] + dt.timedelta(days=1) == b[2]
        assert periods[0][1] == "open" and periods[-1][1] == "open"


def test_observed_matches_model(case):
    rows, _, days = case
    expected = {(e, *p) for e, ds in by_entity(rows).items() for p in model_observed(ds, 30)}
    assert {tuple(r) for r in observed_status_spans(days, "entity_id").collect()} == expected


def test_gaps_keep_multiplicity(case):
    rows, df, _ = case
    expected = Counter()
    for e, ds in by_entity(rows).items():
        ds = sorted(ds)
        for i, day in enumerate(ds):
            prev = ds[i - 1] if i else None
            expected[(e, day, prev, (day - prev).days if prev else None)] += 1
    got = Counter(map(tuple, activity_gaps(df, "entity_id").select(
        "entity_id", "activity_date", "prev_date", "gap_days").collect()))
    assert got == expected


def test_timeline_keeps_repeats(case):
    rows, df, days = case
    timeline = Counter(map(tuple, status_timeline(df, "entity_id").collect()))
    assert sum(timeline.values()) == len(rows) + inactive_periods(days, "entity_id").count()


def test_spans_and_closures(case):
    rows, _, days = case
    spans = {tuple(r) for r in trading_spans(days, "entity_id").collect()}
    closures = {r[0]: (r[1], r[2]) for r in closures_per_entity(days, "entity_id").collect()}
    for e, ds in by_entity(rows).items():
        ds = sorted(set(ds))
        pieces = [[ds[0]]]
        for a, b in zip(ds, ds[1:]):
            if (b - a).days >= 30:
                pieces.append([b])
            else:
                pieces[-1].append(b)
        assert {(e, p[0], p[-1], len(p)) for p in pieces} == {s for s in spans if s[0] == e}
        gaps = [(b - a).days for a, b in zip(ds, ds[1:]) if (b - a).days >= 30]
        assert closures[e] == (len(gaps), sum(g - 1 for g in gaps))


def test_hot_day_is_expanded_by_many_tasks(spark):
    """One shop and day repeated in every input split must not come out of a single task."""
    hot = spark.range(0, 16000, numPartitions=16).select(
        F.lit(1).cast("bigint").alias("entity_id"), F.lit(dt.date(2024, 1, 1)).alias("activity_date"))
    gaps = activity_gaps(hot, "entity_id")
    per_task = gaps.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in per_task) == 16000
    assert max(r["count"] for r in per_task) < 16000 // 2


def test_every_activity_day_is_open(case):
    rows, _, days = case
    periods: dict[int, list] = {}
    for r in status_history(days, "entity_id").collect():
        periods.setdefault(r[0], []).append(r)
    for e, day in rows:
        holding = [p for p in periods[e] if p[2] <= day <= p[3]]
        assert len(holding) == 1 and holding[0][1] == "open"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    offsets=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 200)), min_size=1, max_size=40),
    t=st.integers(2, 40),
)
def test_history_matches_model_on_generated_logs(spark, offsets, t):
    rows = [(e, BASE + dt.timedelta(days=o)) for e, o in offsets]
    days = trading_days(spark.createDataFrame(rows, "entity_id bigint, activity_date date"), "entity_id")
    expected = {(e, *p) for e, ds in by_entity(rows).items() for p in model_history(ds, t)}
    assert {tuple(r) for r in status_history(days, "entity_id", min_gap_days=t).collect()} == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offsets=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60)), min_size=1, max_size=30))
def test_gaps_match_model_on_generated_logs(spark, offsets):
    rows = [(e, BASE + dt.timedelta(days=o)) for e, o in offsets]
    df = spark.createDataFrame(rows, "entity_id bigint, activity_date date").repartition(4)
    expected = Counter()
    for e, ds in by_entity(rows).items():
        ds = sorted(ds)
        for i, day in enumerate(ds):
            prev = ds[i - 1] if i else None
            expected[(e, day, prev, (day - prev).days if prev else None)] += 1
    got = Counter(map(tuple, activity_gaps(df, "entity_id").select(
        "entity_id", "activity_date", "prev_date", "gap_days").collect()))
    assert got == expected


def test_day_repeated_beyond_one_chunk(spark):
    """More copies of one day in one split than a single expansion array may hold."""
    n = 2 * EXPANSION_CHUNK + 5
    rows = spark.range(0, n, numPartitions=1).select(
        F.lit(7).cast("bigint").alias("entity_id"), F.lit(dt.date(2024, 2, 1)).alias("activity_date"))
    earlier = spark.createDataFrame([(7, dt.date(2024, 1, 1))], "entity_id bigint, activity_date date")
    gaps = Counter(map(tuple, activity_gaps(rows.unionByName(earlier), "entity_id").select(
        "entity_id", "activity_date", "prev_date", "gap_days").collect()))
    assert gaps == Counter({
        (7, dt.date(2024, 1, 1), None, None): 1,
        (7, dt.date(2024, 2, 1), dt.date(2024, 1, 1), 31): 1,
        (7, dt.date(2024, 2, 1), dt.date(2024, 2, 1), 0): n - 1,
    })
