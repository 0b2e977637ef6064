"""Order within a group that is too large for one task.

Spark's window functions bring all rows of a group into one task. Where a single entity can hold a large share of all rows, the rows are
instead sorted across all tasks and saved with their place; what one task must know of those before it is one
row for each group and task, small enough for a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _runs(rows: DataFrame, groups: Sequence[str], *values: Column) -> tuple[DataFrame, Window]:
    """One row for each group and task, with ``values``, and the window over the tasks of a group in order."""
    runs = rows.groupBy(*groups, "_task").agg(*values)
    return runs, Window.partitionBy(*(groups or [F.lit(0)])).orderBy("_task")


def saved_in_order(df: DataFrame, path: str, order: Sequence[str | Column], group: str | None = None) -> DataFrame:
    """Save ``df`` at ``path`` sorted by ``group`` and ``order`` across all tasks, and return it with ``_task`` and ``_at``, the place
    of each row."""
    keys = [*([group] if group else []), *order]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
              .withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)))
    placed.write.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def with_position(rows: DataFrame, group: str | None = None) -> DataFrame:
    """Replace the place of rows ``saved_in_order`` by their ``position`` in their group, from 0, and the group's number of ``rows``.

    Values of ``group`` must not be NULL.
    """
    groups = [group] if group else []
    runs, tasks = _runs(rows, groups, F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(tasks.rowsBetween(Window.unboundedPreceding, -1))
    whole = F.sum("_n").over(tasks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    runs = runs.select(*groups, "_task", "_first", F.coalesce(before, F.lit(0)).alias("_before"), whole.alias("rows"))
    return (rows.join(runs, [*groups, "_task"]).withColumn("position", F.col("_before") + F.col("_at") - F.col("_first"))
            .drop("_at", "_task", "_first", "_before"))


def with_previous_value(rows: DataFrame, group: str, column: str, out: str) -> DataFrame:
    """Add ``out``, the value of ``column`` in the group's row before, to rows ``saved_in_order``; NULL in its first row.

    Each task looks back among its own rows; the last value of a group in one task is carried over to the next task that has rows of it.
    """
    runs, tasks = _runs(rows, [group], F.max_by(column, "_at").alias("_last"))
    carried = runs.select(group, "_task", F.lag("_last").over(tasks).alias("_carried"))
    in_task = Window.partitionBy(group, "_task").orderBy("_at")
    return (rows.join(carried, [group, "_task"])
            .withColumn(out, F.when(F.row_number().over(in_task) == 1, F.col("_carried")).otherwise(F.lag(column).over(in_task)))
            .drop("_at", "_task", "_carried"))
