"""Jobs over card payments ``shop_transactions``: a day with a payment is a trading day.

The table is the largest and the most skewed one (a single online shop holds about a
tenth of the payments). Where only days matter, Spark shrinks the payments to one row per shop, day
and task before anything moves. Where payments are counted or summed, each one moves once by its
own id, which spreads the hot shop evenly and drops repeated deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idlespan.functions.dates import OPEN, wall_clock_micros
from idlespan.operators import status_as_of, status_history
from idlespan.operators.ranks import saved_in_order, with_position, with_previous_value
from idlespan.plans.feed import combined_days
from idlespan.plans.shop_daily import DAY, KEY, SILENCE_AS_OF, THRESHOLD, report_quarters
from idlespan.session import new_job_dir
from idlespan.sources.activity import FIRST_VALID_PAYMENT_DAY, payment_activity, payment_days
from idlespan.sources.tables import read_table


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_transactions", "txn_id", KEY, "txn_ts")


def shop_activity_from_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A daily activity log from payments: ``shop_id, trans_date, n_trans`` (distinct payments)."""
    return payment_activity(payments(spark, tables_dir))


def shop_status_from_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop dimension built from payment days."""
    return status_history(payment_days(payments(spark, tables_dir), date_name=DAY), KEY, DAY, THRESHOLD)


def payments_per_status_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every open or closed period of a shop with the payments that fall in it.

    Returns ``shop_id, status, valid_from, valid_to, n_payments, last_payment_on``. Payments before a shop's
    first trading day, or of a shop without history, count on one more row of that shop without status and
    dates, so each payment counts once. Broken clock times count as they are written.

    Periods and daily payment counts are sorted together by shop and day, and each day takes the latest
    period that started by then; that replaces a range join and sees at most two rows per shop and day.
    """
    history = status_history(combined_days(spark, tables_dir), KEY, DAY, THRESHOLD)
    daily = payment_activity(payments(spark, tables_dir), first_valid_day=dt.date.min, date_name="day")
    periods = history.select(
        KEY, F.col("valid_from").alias("day"), F.lit(0).cast("bigint").alias("n_trans"),
        F.struct("status", "valid_from", "valid_to").alias("period"))
    so_far = Window.partitionBy(KEY).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        periods.unionByName(daily, allowMissingColumns=True)
        .withColumn("period", F.last("period", ignorenulls=True).over(so_far))
        .groupBy(KEY, "period")
        .agg(F.sum("n_trans").alias("n_payments"), F.max(F.when(F.col("n_trans") > 0, F.col("day"))).alias("last_payment_on"))
        .select(KEY, "period.*", "n_payments", "last_payment_on")
    )


def like_for_like_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quarter's sales against the same quarter a year before, over shops open throughout both.

    Returns ``quarter, q_start, currency, n_shops, amount, amount_year_before, growth`` for each currency in which
    those shops have a payment in either quarter. ``n_shops`` counts all of them, whatever the currency. Refunds
    subtract. A shop silent for the threshold up to ``SILENCE_AS_OF`` counts as closed from then on.
    """
    quarters = report_quarters(spark, tables_dir)
    year_before = quarters.select(F.add_months("q_start", 12).alias("q_start"))
    compared = quarters.join(year_before, "q_start", "left_semi")
    history = status_history(combined_days(spark, tables_dir), KEY, DAY, THRESHOLD, as_of=SILENCE_AS_OF, ignore_later=False)
    # Closures lie between open periods, so a quarter without one lies in a single period.
    whole = status_as_of(history.where(F.col("status") == OPEN), quarters.select("q_start"), "q_start").where(
        F.col("valid_to") >= F.date_sub(F.add_months("q_start", 3), 1))
    both = F.array("q_start", F.add_months("q_start", 12))
    shops = whole.select(KEY, F.explode(both).alias("q_start")).groupBy(KEY, "q_start").count().where("count = 2")

    paid = (
        read_table(spark, tables_dir, "shop_transactions", "txn_id", KEY, "txn_ts", "amount", "currency")
        .dropna(subset=[KEY, "amount"]).dropDuplicates(["txn_id"])
        .groupBy(KEY, F.trunc(F.col("txn_ts").cast("date"), "quarter").alias("paid_in"),
                 F.upper(F.trim("currency")).alias("currency"))
        .agg(F.sum("amount").alias("paid"))
    )
    none = F.lit(0).cast("decimal(22,2)")
    sides = F.array(
        F.struct(F.col("paid_in").alias("q_start"), F.col("paid").alias("amount"), none.alias("before")),
        F.struct(F.add_months("paid_in", 12).alias("q_start"), none.alias("amount"), F.col("paid").alias("before")))
    totals = (
        paid.select(KEY, "currency", F.inline(sides))
        .groupBy(KEY, "q_start").agg(F.collect_list(F.struct("currency", "amount", "before")).alias("sums"))
    )
    # Each shop adds a row of its own beside those of its currencies, so one pass counts and sums.
    own = F.array(F.struct(F.lit(1).alias("shop"), F.lit(None).cast("string").alias("currency"), none.alias("amount"), none.alias("before")))
    sums = F.transform(F.coalesce("sums", F.array()), lambda s: F.struct(
        F.lit(0).alias("shop"), s["currency"].alias("currency"), s["amount"].alias("amount"), s["before"].alias("before")))
    by_currency = (
        shops.join(totals, [KEY, "q_start"], "left")
        .select("q_start", F.inline(F.concat(own, sums)))
        .groupBy("q_start", "shop", "currency")
        .agg(F.sum("shop").alias("n"), F.sum("amount").cast("decimal(22,2)").alias("amount"),
             F.sum("before").cast("decimal(22,2)").alias("amount_year_before"))
        .withColumn("n_shops", F.sum("n").over(Window.partitionBy("q_start")))
        .where("shop = 0")
    )
    growth = F.try_divide(F.col("amount").cast("double"), F.col("amount_year_before").cast("double")) - 1
    return compared.join(by_currency, "q_start").select(
        "quarter", "q_start", "currency", "n_shops", "amount", "amount_year_before", growth.alias("growth"))


def payment_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each shop usually and at most goes without a payment.

    Returns ``shop_id, n_payments, usual_hours, longest_hours, longest_from`` for shops with at least two payments: the median and the longest time
    between two payments that follow each other, and when the longest began. Broken clock times are left out.

    One shop can have most of the payments. They are sorted across all tasks, first by time to find silences, then
    by length to find the middle ones, and no task ever holds a whole shop.
    """
    work = new_job_dir(spark, "payment_silences")
    first_valid = F.lit(dt.datetime.combine(FIRST_VALID_PAYMENT_DAY, dt.time())).cast("timestamp_ntz")
    paid = payments(spark, tables_dir).where(F.col(KEY).isNotNull() & (F.col("txn_ts") >= first_valid)).dropDuplicates(["txn_id"])
    in_time = saved_in_order(paid.select(KEY, "txn_ts", wall_clock_micros("txn_ts").alias("at")), f"{work}/by_time", ["at"], KEY)
    silences = (
        with_previous_value(in_time, KEY, "txn_ts", "since").where(F.col("since").isNotNull())
        .select(KEY, "since", (F.col("at") - wall_clock_micros("since")).alias("length"))
    )
    by_length = saved_in_order(silences, f"{work}/by_length", ["length", F.desc("since")], KEY)
    ranked = with_position(by_length, KEY)
    # The middle one, or both of them, and the last, which is the earliest of the longest.
    middle = F.col("position").isin(F.floor((F.col("rows") - 1) / 2), F.floor(F.col("rows") / 2))
    last = F.col("position") == F.col("rows") - 1
    hours = lambda micros: micros / 3_600_000_000
    return (
        ranked.where(middle | last).groupBy(KEY)
        .agg((F.max("rows") + 1).alias("n_payments"), hours(F.avg(F.when(middle, F.col("length")))).alias("usual_hours"),
             hours(F.max("length")).alias("longest_hours"), F.max(F.when(last, F.col("since"))).alias("longest_from"))
    )


# The jobs of this module, each (spark, tables_dir) -> DataFrame.
JOBS = (
    "shop_activity_from_transactions",
    "shop_status_from_transactions",
    "payments_per_status_period",
    "like_for_like_sales",
    "payment_silences",
)
