"""Activity days as bitmaps: one row per entity and year, merged by OR.

A year takes six 64-bit words, whatever the number of raw rows. Calendars of several loads merge in any order, a load
merged twice changes nothing, and every question about days can be answered from the merged calendars without the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlespan.operators.gaps import keys_of

#: 64-bit words that hold the up to 366 days of a year.
WORDS = tuple(f"days_{i}" for i in range(6))


def year_calendars(log: DataFrame, keys: str | Sequence[str], day_col: str = "activity_date") -> DataFrame:
    """``keys, year, days_0 .. days_5``: the active days of each entity and year, day ``d`` (from 0) in bit ``d % 64`` of word ``d / 64``.

    ``log`` may repeat days. Each task sends at most one row per entity and year.
    """
    day = F.dayofyear(day_col) - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), day % 64)
    words = [F.bit_or(F.when(F.floor(day / 64) == i, bit).otherwise(F.lit(0).cast("bigint"))).alias(w) for i, w in enumerate(WORDS)]
    return log.groupBy(*keys_of(keys), F.year(day_col).alias("year")).agg(*words)


def merge_calendars(calendars: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One calendar per entity and year from those of several loads."""
    return calendars.groupBy(*keys_of(keys), "year").agg(*[F.bit_or(w).alias(w) for w in WORDS])


def n_active_days() -> Column:
    """The number of days set in a calendar."""
    return sum((F.bit_count(w) for w in WORDS), F.lit(0)).cast("bigint")


def calendar_text() -> Column:
    """A calendar as text: ``1`` or ``0`` for each day of its year from 1 January on, 365 or 366 in all."""
    bits = F.concat(*[F.reverse(F.lpad(F.bin(w), 64, "0")) for w in WORDS])
    return F.substring(bits, F.lit(1), F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))))


def calendar_days(calendars: DataFrame, keys: str | Sequence[str], day_col: str = "activity_date") -> DataFrame:
    """The distinct ``(keys, day)`` pairs held by merged calendars, as every operator on days takes them."""
    text = calendars.select(*keys_of(keys), F.make_date("year", F.lit(1), F.lit(1)).alias("_first"), calendar_text().alias("_text"))
    days = F.filter(F.sequence(F.lit(0), F.length("_text") - 1), lambda d: F.substring("_text", d + 1, F.lit(1)) == "1")
    return (text.select(*keys_of(keys), "_first", F.explode(days).alias("_day"))
            .select(*keys_of(keys), F.date_add("_first", F.col("_day")).alias(day_col)))
