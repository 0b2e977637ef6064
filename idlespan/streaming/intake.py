"""Taking in franchise CSV files as they arrive.

Each micro-batch is a set of new files. Their headers are found, their lines read by column name and classified, and four tables
grow under one folder, each with a partition for the batch:

* ``lines``: every line, under ``outcome=typed`` or ``outcome=rejected`` (with the reason);
* ``days``: the trading days that no earlier file held, with the file that brought them;
* ``receipts``: one row for each file.

Spark remembers which files a finished batch took in. A batch that it repeats after a failure has the same files and number and
replaces what the first attempt wrote, so every file is taken in exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlespan.sources.csv_files import file_name, first_lines, read_csv_files, with_file
from idlespan.sources.feed import HEADER, classify_lines

RECEIPTS = ("source_file string, n_lines bigint, n_usable bigint, n_rejected bigint, first_day date, last_day date, "
            "n_new_days bigint")
_DAYS = "shop_id bigint, trans_date date, source_file string, batch bigint"
_LINES = "source_file string, shop_id bigint, trans_date date, n_trans bigint, reason string, outcome string"


def _prepare(spark: SparkSession, root: str) -> None:
    """Tables without rows, for readers that come before any file has arrived."""
    for name, schema in (("days", _DAYS), ("receipts", RECEIPTS)):
        columns = ", ".join(c for c in schema.split(", ") if not c.startswith("batch"))
        spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{root}/{name}/batch=-1")


def _take_in(spark: SparkSession, headers: list[tuple[str, str]], root: str, batch: int) -> None:
    """Add the files named in ``headers``, each with its first line, as batch number ``batch``."""
    lines = classify_lines(read_csv_files(spark, headers, HEADER)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("rejected")))
    lines.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/lines/batch={batch}")
    written = spark.read.schema(_LINES).parquet(f"{root}/lines/batch={batch}")

    # Of several files that hold a day, the first by name brought it.
    days = written.where("outcome = 'typed'").groupBy("shop_id", "trans_date").agg(F.min("source_file").alias("source_file"))
    earlier = spark.read.schema(_DAYS).parquet(f"{root}/days").where(F.col("batch") < batch).select("shop_id", "trans_date")
    days.join(earlier, ["shop_id", "trans_date"], "left_anti").write.mode("overwrite").parquet(f"{root}/days/batch={batch}")
    new_days = (spark.read.schema("shop_id bigint, trans_date date, source_file string").parquet(f"{root}/days/batch={batch}")
                .groupBy("source_file").agg(F.count(F.lit(1)).alias("n_new_days")))

    usable = F.col("outcome") == "typed"
    counts = written.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(usable).alias("n_usable"), F.count_if(~usable).alias("n_rejected"),
        F.min(F.when(usable, F.col("trans_date"))).alias("first_day"), F.max(F.when(usable, F.col("trans_date"))).alias("last_day"))
    # A file with a header alone has a receipt too.
    files = spark.createDataFrame([(file_name(path),) for path, _ in headers], "source_file string")
    (files.join(counts, "source_file", "left").join(new_days, "source_file", "left")
     .fillna(0, ["n_lines", "n_usable", "n_rejected", "n_new_days"])
     .write.mode("overwrite").parquet(f"{root}/receipts/batch={batch}"))


def run_intake_stream(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Take in every file that has arrived in ``folder`` since the last run with the same ``root``, and stop.

    Files without a line are passed over. ``max_files_per_trigger`` bounds a micro-batch when many files wait.
    """
    _prepare(spark, root)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def per_batch(lines: DataFrame, batch: int) -> None:
        headers = [tuple(r) for r in first_lines(lines).collect()]  # one line for each new file
        _take_in(lines.sparkSession, headers, root, batch)

    (with_file(reader.text(folder)).writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def receipts(spark: SparkSession, root: str) -> DataFrame:
    """What was taken in, one row for each file: its lines, usable and rejected ones, their first and last day, and its new days."""
    return spark.read.schema(RECEIPTS).parquet(f"{root}/receipts").select(*[c.split()[0] for c in RECEIPTS.split(", ")])


def typed_days(spark: SparkSession, root: str) -> DataFrame:
    """The distinct trading days of all files so far: ``shop_id, trans_date, source_file``."""
    return spark.read.schema(_DAYS).parquet(f"{root}/days").drop("batch")
