"""Every version of a history: each period with the time from which and until which it was known.

Rows that arrive late rewrite the past: a day between two others can shorten a closure, split it or make it vanish. One pass over an
entity's days, in the order in which they became known, finds when each period appeared and when it was replaced.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlespan.functions.dates import CLOSED, END_DATE, OPEN
from idlespan.operators.gaps import check_threshold, keys_of

_END = (END_DATE - dt.date(1970, 1, 1)).days


class Spans:
    """Runs of active days, as day numbers, with no gap of ``min_gap_days`` or more."""

    def __init__(self, min_gap_days: int) -> None:
        self.min_gap, self.first, self.last = min_gap_days, [], []

    def add(self, day: int) -> bool:
        """Take in a day and tell whether a period of the history changes.

        A day never splits a span. One that only moves the end of the latest span changes nothing, since that period is open-ended.
        """
        at = bisect_right(self.first, day)
        left = at > 0 and day - self.last[at - 1] < self.min_gap
        right = at < len(self.first) and self.first[at] - day < self.min_gap
        if left and day <= self.last[at - 1]:
            return False
        if left and right:
            self.last[at - 1] = self.last.pop(at)
            self.first.pop(at)
        elif left:
            self.last[at - 1] = day
            return at < len(self.first)
        elif right:
            self.first[at] = day
        else:
            self.first.insert(at, day)
            self.last.insert(at, day)
        return True

    def periods(self) -> Iterator[tuple[str, int, int]]:
        """The open and closed periods, as ``status, valid_from, valid_to``."""
        for i, start in enumerate(self.first):
            if i:
                yield CLOSED, self.last[i - 1] + 1, start - 1
            yield OPEN, start, self.last[i] if i + 1 < len(self.first) else _END


def period_versions(known: Iterable[tuple[int, int]], min_gap_days: int) -> Iterator[tuple]:
    """``status, valid_from, valid_to, known_from, known_until`` from pairs of a time and a day that became known then, in order."""
    spans, current = Spans(min_gap_days), {}
    for at, days in groupby(known, key=lambda k: k[0]):
        if any([spans.add(day) for _, day in days]):
            now = set(spans.periods())
            for gone in current.keys() - now:
                yield *gone, current.pop(gone), at
            for new in now - current.keys():
                current[new] = at
    for period, since in current.items():
        yield *period, since, None


def history_versions(log: DataFrame, keys: str | Sequence[str], day_col: str, known_col: str, min_gap_days: int = 30) -> DataFrame:
    """``keys, status, valid_from, valid_to, known_from, known_until`` for every period that the history ever had.

    ``log`` has the keys, the active day and the time at which each row became known; rows without one are left out. ``known_from`` is the time that
    brought a period, ``known_until`` the one that ended it (excluded), NULL if it still holds. A period that returns has a row for
    each stretch. Days are first reduced to the time at which each became known, so a task holds at most one row for each day of an entity.
    """
    check_threshold(min_gap_days)
    ks = keys_of(keys)
    first_known = (
        log.where(F.col(known_col).isNotNull()).groupBy(*ks, F.unix_date(day_col).alias("_day"))
        .agg(F.unix_micros(F.min(known_col)).alias("_known"))
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("_known", "ascending"), ("_day", "ascending")])
        rows = list(period_versions(zip(table["_known"].to_pylist(), table["_day"].to_pylist()), min_gap_days))
        columns = dict(zip(("status", "_from", "_to", "_since", "_until"), zip(*rows)))
        types = (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
        return pa.table({k: table[k].take(pa.array([0] * len(rows))) for k in ks}
                        | {n: pa.array(v, t) for (n, v), t in zip(columns.items(), types)})

    key_types = ", ".join(f"`{k}` {first_known.schema[k].dataType.simpleString()}" for k in ks)
    return (
        first_known.groupBy(*ks)
        .applyInArrow(run, f"{key_types}, status string, _from int, _to int, _since bigint, _until bigint")
        .select(*ks, "status", F.date_from_unix_date("_from").alias("valid_from"), F.date_from_unix_date("_to").alias("valid_to"),
                F.timestamp_micros("_since").alias("known_from"), F.timestamp_micros("_until").alias("known_until"))
    )
