"""Periods held against other periods: which overlap, and how many days they cover together.

All periods are inclusive and belong to an entity. Two cases are told apart. If the periods of each side never overlap among
themselves, as closures of one shop don't, ``overlaps_of_disjoint`` finds all pairs in one sort, without a join.
Any other periods are joined by the months they touch (``overlapping``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlespan.operators.gaps import keys_of


def common_days(from_a: str, to_a: str, from_b: str, to_b: str) -> Column:
    """Days in both periods, 0 if they share none or one has no dates."""
    days = F.datediff(F.least(F.col(to_a), F.col(to_b)), F.greatest(F.col(from_a), F.col(from_b))) + 1
    known = F.col(from_a).isNotNull() & F.col(from_b).isNotNull()
    return F.when(known, F.greatest(days, F.lit(0))).otherwise(0).cast("bigint")


def overlaps_of_disjoint(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Every pair of a left and a right period of one entity that share a day, and every period that shares none.

    Both sides have the keys, ``valid_from`` and ``valid_to``; the periods of one entity and side must not overlap. Returns ``keys,
    left_from, left_to, right_from, right_to``, with NULLs for the other side where a period has no partner.

    An overlap begins on the day on which the later of its two periods starts, while the other is under way. So each period, in order
    of its first day, needs to look only at the other side's latest period before it: each pair is found once, and nothing else
    is compared. A period without a partner is one that found none and in which no other starts.
    """
    ks = keys_of(keys)
    period = F.struct("valid_from", "valid_to")
    # Of two periods with the same first day, the right one comes second and finds the left one.
    both = (left.select(*ks, "valid_from", "valid_to", F.lit(0).alias("_side"))
            .unionByName(right.select(*ks, "valid_from", "valid_to", F.lit(1).alias("_side"))))
    in_order = Window.partitionBy(*ks).orderBy("valid_from", "_side")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)

    def latest(side: int) -> Column:
        return F.last(F.when(F.col("_side") == side, period), ignorenulls=True).over(so_far)

    # The next period of the other side is the next row: if that is of the same side, this period has ended by then.
    follows = F.lead("_side").over(in_order), F.lead("valid_from").over(in_order)
    found = both.select(
        *ks, "_side", period.alias("_own"), F.when(F.col("_side") == 0, latest(1)).otherwise(latest(0)).alias("_other"),
        F.coalesce((follows[0] != F.col("_side")) & (follows[1] <= F.col("valid_to")), F.lit(False)).alias("_met_later"))
    under_way = F.coalesce(F.col("_other.valid_to") >= F.col("_own.valid_from"), F.lit(False))
    found = found.withColumn("_other", F.when(under_way, F.col("_other"))).where(under_way | ~F.col("_met_later"))
    own_left = F.col("_side") == 0
    sides = found.select(*ks, F.when(own_left, F.col("_own")).otherwise(F.col("_other")).alias("_l"),
                         F.when(own_left, F.col("_other")).otherwise(F.col("_own")).alias("_r"))
    return sides.select(*ks, F.col("_l.valid_from").alias("left_from"), F.col("_l.valid_to").alias("left_to"),
                        F.col("_r.valid_from").alias("right_from"), F.col("_r.valid_to").alias("right_to"))


def overlapping(left: DataFrame, right: DataFrame, keys: str | Sequence[str],
                left_period: tuple[str, str], right_period: tuple[str, str]) -> DataFrame:
    """Join periods that share a day, each pair once, with all columns of both sides.

    Periods may overlap within a side. Both are dealt by entity and month, so even an entity with very many periods is spread over
    tasks, and only periods that touch the same month are compared. A pair counts in the month in which its common days begin.
    Periods with a NULL date, or that end before they begin, overlap nothing. Other columns must differ in name.
    """
    ks = keys_of(keys)

    def by_month(df: DataFrame, period: tuple[str, str]) -> DataFrame:
        months = F.sequence(F.trunc(period[0], "month"), F.trunc(period[1], "month"), F.expr("INTERVAL 1 MONTH"))
        return df.where(F.col(period[0]) <= F.col(period[1])).withColumn("_month", F.explode(months))

    begins = F.greatest(F.col(left_period[0]), F.col(right_period[0]))
    return (
        by_month(left, left_period).join(by_month(right, right_period), [*ks, "_month"])
        .where((begins <= F.least(F.col(left_period[1]), F.col(right_period[1]))) & (F.trunc(begins, "month") == F.col("_month")))
        .drop("_month")
    )


def covered_days(pairs: DataFrame, period: Sequence[str], first: str, last: str) -> DataFrame:
    """For each of ``period``, the number of its parts from ``first`` to ``last`` and the days in at least one of them.

    Returns ``period, n_parts, n_days``. Parts may overlap; each counts the days after all parts that began before it.
    """
    before = Window.partitionBy(*period).orderBy(first, last).rowsBetween(Window.unboundedPreceding, -1)
    seen_until = F.max(last).over(before)
    new_days = F.datediff(F.col(last), F.greatest(F.date_sub(first, 1), seen_until))
    return (
        pairs.withColumn("_new", F.greatest(new_days, F.lit(0)))
        .groupBy(*period).agg(F.count(F.lit(1)).alias("n_parts"), F.sum("_new").cast("bigint").alias("n_days"))
    )
