"""Tables saved in Spark's catalog, read back by name.

A table can be bucketed by its entity key: each bucket is then one file that holds all rows of its entities, and Spark knows it.
Windows, aggregates and joins keyed by the entity read such a table without a shuffle, which pays off when
several jobs build on the same log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from idlespan.sinks.files import staged_in_order


def _location(spark: SparkSession, name: str) -> str:
    """Where table ``schema.table`` lies: its own folder under its schema's."""
    schema, table = name.split(".")
    return f"{spark.catalog.getDatabase(schema).locationUri.rstrip('/')}/{table}"


def save_as_table(df: DataFrame, name: str, order_by: Sequence[str] = (), bucket_by: str | None = None) -> DataFrame:
    """Replace catalog table ``name`` (``schema.table``) as a whole with ``df`` and return it, read by name.

    The schema must exist. Rows are sorted by ``order_by``, across all files, or within each bucket if ``bucket_by`` names a column: then there are
    as many buckets as the session has shuffle partitions. The location is stated, so a new session whose catalog doesn't
    know the table yet can replace what an earlier one left there.
    """
    spark = df.sparkSession
    if bucket_by is None:
        with staged_in_order(df, order_by) as out:
            out.write.mode("overwrite").option("path", _location(spark, name)).saveAsTable(name)
    else:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Dealt like the buckets, so each task writes one bucket as one file.
        (df.repartition(n, bucket_by).write.mode("overwrite").option("path", _location(spark, name))
         .bucketBy(n, bucket_by).sortBy(*dict.fromkeys([bucket_by, *order_by])).saveAsTable(name))
    return spark.table(name)
