"""Every version of the history, against the history rebuilt at each load time."""

from __future__ import annotations

import datetime as dt
import random

from idlespan.operators import status_history
from idlespan.operators.versions import history_versions
from idlespan.plans import shop_daily
from tests.conftest import rows_of

LOADED = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def test_versions_equal_histories_at_every_load_time(spark):
    rng = random.Random(11)
    rows = []
    for shop in range(25):
        for _ in range(rng.randrange(1, 14)):
            rows.append((shop, dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(250)), LOADED + dt.timedelta(hours=rng.randrange(12))))
    rows += rows[::7] + [(None, dt.date(2021, 1, 1), LOADED), (1, None, LOADED), (1, dt.date(2021, 1, 1), None)]
    log = spark.createDataFrame(rows, "shop_id bigint, day date, loaded timestamp").dropna(subset=["shop_id", "day"])
    found = history_versions(log, "shop_id", "day", "loaded").collect()
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    for hours in range(13):
        at = LOADED + dt.timedelta(hours=hours)
        known = spark.createDataFrame([r[:2] for r in rows if r[0] is not None and r[1] and r[2] and r[2] <= at] or [], "shop_id bigint, day date")
        wanted = {tuple(r) for r in status_history(known.distinct(), "shop_id", "day").collect()}
        held = [tuple(r)[:4] for r in found if utc(r.known_from) <= at and (r.known_until is None or utc(r.known_until) > at)]
        assert len(held) == len(set(held)) and set(held) == wanted
    keys = [(r.shop_id, r.valid_from, r.known_from) for r in found]
    assert len(keys) == len(set(keys))


def test_versions_of_the_shop_dimension(spark, sf001, odd):
    for tables in (sf001, odd):
        versions = shop_daily.shop_status_bitemporal(spark, tables).cache()
        columns = ["shop_id", "status", "valid_from", "valid_to"]
        assert rows_of(versions.where("known_until IS NULL").select(columns)) == rows_of(shop_daily.shop_history(spark, tables))
        cut = shop_daily.AS_REPORTED_AT.isoformat()
        then = versions.where(f"known_from < '{cut}' AND (known_until IS NULL OR known_until >= '{cut}')")
        assert rows_of(then.select(columns)) == rows_of(shop_daily.status_history_as_reported(spark, tables))
        versions.unpersist()
