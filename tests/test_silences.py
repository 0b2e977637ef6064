"""Spans kept in a stream's state give the batch results, with late rows and across restarts."""

from __future__ import annotations

import datetime as dt

from idlespan.operators import inactive_periods
from idlespan.sources.activity import trading_days
from idlespan.sources.tables import SHOP_DAILY
from idlespan.streaming import read_stream
from idlespan.streaming.silences import closure_alerts, history_of_spans, run_silence_stream, span_ends
from tests.test_maintained import as_set, batch_history, daily_rows, land


def expected_alerts(rows) -> set[tuple]:
    """Every trading day held against all later ones of its shop."""
    reported: dict[tuple, dt.date] = {}
    for shop, day, _, at in rows:
        if shop is not None and day:
            reported[shop, day] = min(at.date(), reported.get((shop, day), at.date()))
    newest, alerts = max(day for _, day in reported), set()
    for (shop, day), at in reported.items():
        due = max(day + dt.timedelta(days=30), at)
        later = [reported[shop, d] for d in (day + dt.timedelta(days=i) for i in range(1, 30)) if (shop, d) in reported]
        if day <= newest - dt.timedelta(days=30) and not any(r <= due for r in later):
            alerts.add((shop, day, due, min(later, default=None)))
    return alerts


def test_state_of_each_shop_follows_late_rows_and_restarts(spark, tmp_path):
    rows = daily_rows(21, n_shops=40)
    root, landing = str(tmp_path / "state"), str(tmp_path / "landing")
    stream = lambda: read_stream(spark, landing, SHOP_DAILY, max_files_per_trigger=3)
    for _ in land(spark, rows, SHOP_DAILY, "reported_at", landing, 3):
        run_silence_stream(stream(), root)
    run_silence_stream(stream(), root)  # nothing new has arrived
    ends = span_ends(spark, root).cache()
    df = spark.createDataFrame(rows, SHOP_DAILY)
    assert as_set(history_of_spans(ends)) == as_set(batch_history(df))
    found = {tuple(r) for r in closure_alerts(ends).collect()}
    assert found == expected_alerts(rows) and any(r[3] for r in found)
    standing = {(s, m) for s, m, _, withdrawn in found if withdrawn is None}
    days = trading_days(df.dropna(subset=["shop_id", "trans_date"]), "shop_id", "trans_date")
    closures = {(s, start - dt.timedelta(days=1)) for s, start, _ in rows_of_dates(inactive_periods(days, "shop_id", "trans_date"))}
    assert closures <= standing


def rows_of_dates(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
