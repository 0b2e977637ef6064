"""Writing results as Parquet tables and CSV exports, and reading them back.

Every write replaces its whole target, so running a job again after a failure leaves
the same output. Ordered outputs are range-partitioned and sorted by Spark, which keeps
the part files in key order without funnelling the data through one task; the data to
sort is staged once first, so the sort's sampling pass does not recompute it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from idlespan.session import new_job_dir

HISTORY_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])


def history_schema(key: str, key_type: T.DataType = T.LongType()) -> T.StructType:
    """Schema of a dimension keyed by one column."""
    return T.StructType([T.StructField(key, key_type), *HISTORY_SCHEMA.fields])


@contextmanager
def staged_in_order(df: DataFrame, order_by: Sequence[str]) -> Iterator[DataFrame]:
    """``df`` globally sorted by ``order_by``, computed once.

    A global sort samples its input to choose range boundaries and then reads it again;
    the result is first written to a staging folder under the shared checkpoint folder, so
    both passes read that folder instead of recomputing ``df``. The folder is made here
    and removed once the sorted data has been written.
    """
    if not order_by:
        yield df
        return
    spark = df.sparkSession
    staging = new_job_dir(spark, "unsorted")
    df.write.parquet(staging)
    try:
        yield spark.read.parquet(staging).orderBy(*order_by)
    finally:
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(staging)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def write_table(df: DataFrame, path: str, order_by: Sequence[str] = (), partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``, sorted by ``order_by`` if given."""
    with staged_in_order(df, order_by) as out:
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Replace the CSV export at ``path``: a header in each part file, ISO dates, rows in
    ``order_by`` order across the part files."""
    with staged_in_order(df, order_by) as out:
        (out.write.mode("overwrite")
            .option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a header under an explicit schema."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST")
            .csv(path))
