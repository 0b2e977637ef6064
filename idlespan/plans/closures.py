"""Jobs that explain closures: how they move the number of open shops, whether they were planned, whether payments
show them too, and how long shops stay open before one.

Closures are idle days between two trading days at least the threshold apart, as in every history here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idlespan.functions.dates import CLOSED, END_DATE, OPEN, quarter_start
from idlespan.operators import (
    common_days, covered_days, inactive_periods, overlapping, overlaps_of_disjoint, quarter_calendar)
from idlespan.plans.feed import combined_days, status_history_combined_sources
from idlespan.plans.shop_daily import DAY, KEY, SILENCE_AS_OF, THRESHOLD, report_quarters, shop_days, shop_history
from idlespan.plans.transactions import payments
from idlespan.session import job_dir
from idlespan.sinks.files import write_table
from idlespan.sources.activity import payment_days
from idlespan.sources.tables import read_table

#: First and last day of the quarters whose movements are reported.
REPORTED = (dt.date(2021, 1, 1), dt.date(2022, 12, 31))


def shop_movements_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the number of open shops moved in each reported quarter, from both reporting channels.

    Returns ``quarter, q_start, n_open, n_new, n_closed, n_reopened, n_open_next``: shops open on the quarter's first day; histories, closures and
    reopenings that begin after it, up to and including the first day of the next quarter; and shops open on that
    day. Every period of every shop is one movement, so the open counts are running sums over quarters.
    """
    before = F.lag("status").over(Window.partitionBy(KEY).orderBy("valid_from"))
    movements = (
        status_history_combined_sources(spark, tables_dir).withColumn("_before", before)
        # A movement on a quarter's first day belongs to the quarter that ends there.
        .groupBy(quarter_start(F.date_sub("valid_from", 1)).alias("q_start"))
        .agg(F.count_if(F.col("_before").isNull()).alias("n_new"),
             F.count_if(F.col("status") == CLOSED).alias("n_closed"),
             F.count_if((F.col("status") == OPEN) & (F.col("_before") == CLOSED)).alias("n_reopened"))
    )
    change = F.col("n_new") - F.col("n_closed") + F.col("n_reopened")
    return (
        quarter_calendar(spark, *REPORTED).join(movements, "q_start", "full").fillna(0, ["n_new", "n_closed", "n_reopened"])
        .withColumn("n_open_next", F.sum(change).over(Window.orderBy("q_start")))  # one row for each quarter
        .where(F.col("quarter").isNotNull())
        .select("quarter", "q_start", (F.col("n_open_next") - change).alias("n_open"), "n_new", "n_closed", "n_reopened", "n_open_next")
    )


def closures_against_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every closure found in activity, from both reporting channels, with the days that plans cover.

    Returns ``shop_id, closed_from, closed_to, n_days, n_plans, n_planned_days``. A day that several plans cover counts once. A plan without an end
    runs to the end of the closure that holds its first day. Plans without a shop or first day, or with swapped dates, are left out.
    """
    closures = inactive_periods(combined_days(spark, tables_dir), KEY, DAY, THRESHOLD).toDF(KEY, "closed_from", "closed_to")
    plans = (read_table(spark, tables_dir, "shop_closure_plans", KEY, "planned_from", "planned_to")
             .withColumn("planned_until", F.coalesce("planned_to", "planned_from")))
    pairs = overlapping(closures, plans, KEY, ("closed_from", "closed_to"), ("planned_from", "planned_until"))
    parts = pairs.select(
        KEY, "closed_from", F.greatest("planned_from", "closed_from").alias("first"),
        F.when(F.col("planned_to").isNull(), F.col("closed_to")).otherwise(F.least("planned_to", "closed_to")).alias("last"))
    covered = covered_days(parts, [KEY, "closed_from"], "first", "last").toDF(KEY, "closed_from", "n_plans", "n_planned_days")
    return (
        closures.join(covered, [KEY, "closed_from"], "left").fillna(0, ["n_plans", "n_planned_days"])
        .select(KEY, "closed_from", "closed_to", (F.datediff("closed_to", "closed_from") + 1).cast("bigint").alias("n_days"),
                "n_plans", "n_planned_days")
    )


def closures_reported_against_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closures found in shops' reports beside those found in card payments.

    Returns ``shop_id, reported_from, reported_to, paid_from, paid_to, common_days``: a row for each pair that shares a day, and one for each closure that
    shares none, with NULLs for the other source.
    """
    reported = inactive_periods(combined_days(spark, tables_dir), KEY, DAY, THRESHOLD)
    paid = inactive_periods(payment_days(payments(spark, tables_dir), date_name=DAY), KEY, DAY, THRESHOLD)
    names = (KEY, "valid_from", "valid_to")
    pairs = overlaps_of_disjoint(reported.toDF(*names), paid.toDF(*names), KEY)
    return pairs.toDF(KEY, "reported_from", "reported_to", "paid_from", "paid_to").withColumn(
        "common_days", common_days("reported_from", "reported_to", "paid_from", "paid_to"))


def open_period_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each shop format, the share of open periods that last longer than a number of days (product-limit estimate).

    Returns ``shop_format, n_days, n_at_risk, n_ended, share_open`` for each length at which a period of the format ended. Periods still
    running on ``SILENCE_AS_OF`` count as at risk up to the length they have reached. Shops missing from the master have a NULL format.
    """
    ended = F.col("valid_to") < F.lit(END_DATE)
    until = F.when(ended, F.col("valid_to")).otherwise(F.lit(SILENCE_AS_OF))
    formats = read_table(spark, tables_dir, "shops", KEY, "shop_format")
    lengths = (
        shop_history(spark, tables_dir, as_of=SILENCE_AS_OF).where(F.col("status") == OPEN)
        .select(KEY, ended.alias("ended"), (F.datediff(until, "valid_from") + 1).alias("n_days"))
        .join(formats, KEY, "left")
        .groupBy("shop_format", "n_days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_ended"))
    )
    # From here on there is at most one row for each format and day of the log's span.
    by_length = Window.partitionBy("shop_format").orderBy("n_days")
    to_come = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stays = 1 - F.col("n_ended") / F.col("n_at_risk")
    return (
        lengths.withColumn("n_at_risk", F.sum("n").over(to_come)).where("n_ended > 0")
        .select("shop_format", "n_days", "n_at_risk", "n_ended", F.product(stays).over(by_length).alias("share_open"))
    )


#: Logarithm of a summary's size. It is exact up to 16,384 shops and within 2.5 % beyond, and never exceeds 128 KiB.
SKETCH_SIZE = 14


def shops_closed_in_spans(summaries: DataFrame) -> DataFrame:
    """``q_from, q_to, n_shops_estimate`` for every span of the quarters in ``summaries`` (``q_start`` and a theta sketch ``shops``).

    A shop closed in several quarters of a span counts once. Only the summaries are read, one row for each quarter.
    """
    starts = F.array_agg("q_start").over(Window.partitionBy(F.lit(0)))
    spans = F.flatten(F.transform(
        F.filter("starts", lambda a: a <= F.col("q_start")),
        lambda a: F.transform(F.filter("starts", lambda b: b >= F.col("q_start")), lambda b: F.struct(a.alias("q_from"), b.alias("q_to")))))
    united = F.theta_sketch_estimate(F.theta_union_agg("shops", SKETCH_SIZE))
    return (summaries.withColumn("starts", starts).select("shops", F.inline(spans))
            .groupBy("q_from", "q_to").agg(F.coalesce(united, F.lit(0)).cast("double").alias("n_shops_estimate")))


def shops_closed_in_span_approx(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """About how many shops were closed at some time in each span of reporting quarters.

    One summary per quarter is saved at ``target``, and every span is answered from those alone.
    """
    target = target or job_dir(spark, "shops_closed_in_span_approx", tables_dir)
    quarters = F.sequence(quarter_start("inactive_from"), quarter_start("inactive_to"), F.expr("INTERVAL 3 MONTHS"))
    closed = inactive_periods(shop_days(spark, tables_dir), KEY, DAY, THRESHOLD).select(KEY, F.explode(quarters).alias("q_start"))
    sketches = closed.groupBy("q_start").agg(F.theta_sketch_agg(KEY, SKETCH_SIZE).alias("shops"))
    write_table(report_quarters(spark, tables_dir).select("q_start").join(sketches, "q_start", "left"), target)
    return shops_closed_in_spans(spark.read.schema("q_start date, shops binary").parquet(target))


# The jobs of this module, each (spark, tables_dir) -> DataFrame.
JOBS = (
    "shop_movements_by_quarter",
    "closures_against_plans",
    "closures_reported_against_paid",
    "open_period_survival",
    "shops_closed_in_span_approx",
)
