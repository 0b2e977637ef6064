"""Entity counts over histories and gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlespan.functions.dates import CLOSED
from idlespan.operators.gaps import check_threshold, is_gap, keys_of, with_previous_day


def count_ever_in_status(history: DataFrame, keys: str | Sequence[str], status: str = CLOSED) -> DataFrame:
    """One row, ``n_entities``: entities with at least one period in ``status`` (0 when none)."""
    ks = keys_of(keys)
    return history.where(F.col("status") == F.lit(status)).agg(F.count_distinct(*ks).alias("n_entities"))


def count_by_status(history: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """``status, n_entities``: for each status that occurs, the entities ever in it."""
    ks = keys_of(keys)
    return history.groupBy("status").agg(F.count_distinct(*ks).alias("n_entities"))


def entities_with_gap(
    days: DataFrame, keys: str | Sequence[str], day_col: str = "activity_date", min_gap_days: int = 30
) -> DataFrame:
    """Distinct entities with two consecutive days at least ``min_gap_days`` apart.

    This is the set of entities whose history has a closed period, found without building
    the history: one window pass, then a distinct that needs no further shuffle because
    the rows are already partitioned by entity.
    """
    check_threshold(min_gap_days)
    ks = keys_of(keys)
    return (
        with_previous_day(days, ks, day_col)
        .where(is_gap(F.col("gap_days"), min_gap_days))
        .select(*ks)
        .distinct()
    )


def count_entities_with_gap(
    days: DataFrame, keys: str | Sequence[str], day_col: str = "activity_date", min_gap_days: int = 30
) -> DataFrame:
    """One row, ``n_entities``: the exact number of entities that were ever closed."""
    return entities_with_gap(days, keys, day_col, min_gap_days).agg(F.count(F.lit(1)).alias("n_entities"))


def estimate_entities_with_gap(
    days: DataFrame,
    keys: str | Sequence[str],
    day_col: str = "activity_date",
    min_gap_days: int = 30,
    relative_sd: float = 0.01,
) -> DataFrame:
    """One row, ``n_entities_estimate`` (``double``): a HyperLogLog++ estimate of the
    entities that were ever closed.

    Each task keeps a fixed-size sketch, so the estimate costs no shuffle of entity keys.
    With the default relative standard deviation of 1% the estimate lies within 5% of the
    exact count with overwhelming probability; an empty set gives exactly 0.
    """
    check_threshold(min_gap_days)
    ks = keys_of(keys)
    key = ks[0] if len(ks) == 1 else F.struct(*ks)
    gaps = with_previous_day(days, ks, day_col).where(is_gap(F.col("gap_days"), min_gap_days))
    return gaps.agg(F.approx_count_distinct(key, relative_sd).cast("double").alias("n_entities_estimate"))


def closures_per_entity(
    days: DataFrame, keys: str | Sequence[str], day_col: str = "activity_date", min_gap_days: int = 30
) -> DataFrame:
    """``keys, n_closures, closed_days`` for every entity with an activity day.

    ``closed_days`` adds up the idle days ``b - a - 1`` of each closure. Entities never
    closed get zeros; final silence counts nothing.
    """
    check_threshold(min_gap_days)
    ks = keys_of(keys)
    gap = is_gap(F.col("gap_days"), min_gap_days)
    return (
        with_previous_day(days, ks, day_col)
        .groupBy(*ks)
        .agg(
            F.count_if(gap).cast("bigint").alias("n_closures"),
            F.coalesce(F.sum(F.when(gap, F.col("gap_days") - 1)), F.lit(0)).cast("bigint").alias("closed_days"),
        )
    )
