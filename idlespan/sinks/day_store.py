"""A maintained store of activity days and of the tables derived from them.

Late rows can change any part of an entity's history, so a maintained dimension must be
recomputable per entity from all of its days. The store keeps exactly that and nothing
more: the distinct ``(entity, day)`` pairs, bounded per entity by the days in the log's
span, however many raw rows arrive.

Layout under ``root``::

    settings/                         bucket count and day columns, fixed when the store is created
    settled/load_id=<id>/             whether the derived tables reflect a load
    days/load_id=<id>/bucket=<b>/     distinct pairs delivered by one load, sorted by key
    <derived>/bucket=<b>/             a table computed from the days of bucket b

An entity's bucket is a hash of its key modulo ``n_buckets``. A load replaces its own folder
as a whole, so one that is sent again, after a failure or with rows withdrawn, leaves no
copies and nothing of what it held before. Derived tables are then recomputed for the buckets
in which it brought or withdrew days and replace just those partitions.
Every step is idempotent, which makes a load safe to retry and a stream safe to restart from
its checkpoint.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "bucket"
LOAD_ID = "load_id"
_LOAD_ID = re.compile(r"[A-Za-z0-9_.-]+")


def entity_bucket(keys: Sequence[str], n_buckets: int) -> Column:
    """The bucket of an entity: a 64-bit hash of its key columns modulo ``n_buckets``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], shuffle: bool = True, whole: bool = False
) -> None:
    """Write ``df`` replacing only the partitions it contains, or the ``whole`` table.

    With ``shuffle``, rows are first hash-partitioned by the partition columns, so each
    output partition is written by one task as one file instead of a small file from every
    task. Pass ``shuffle=False`` for data that is already partitioned that way.
    """
    out = df.repartition(*partition_by) if shuffle else df
    (out.write.mode("overwrite")
       .option("partitionOverwriteMode", "static" if whole else "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


@dataclass
class DayStore:
    """Distinct activity days of many entities, with tables derived per bucket.

    ``n_buckets`` is fixed for the life of a store: it decides where each entity's days
    live, and each bucket is one task's work. A new store takes the session's number of shuffle
    partitions unless told otherwise; an existing one keeps its own.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    day_col: str = "activity_date"
    n_buckets: int | None = None
    _schema: T.StructType | None = field(default=None, init=False, repr=False)

    @property
    def days_path(self) -> str:
        return f"{self.root}/days"

    def derived_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def settings_path(self) -> str:
        return f"{self.root}/settings"

    def open(self, days: DataFrame | None = None) -> None:
        """Read the store's settings, recording them first if ``days`` come to a new store.

        Entities are placed by ``hash(key) % n_buckets``; opening a store with another count would
        look for their days in the wrong buckets, so it is refused.
        """
        if self._schema is not None:
            return
        settings = "n_buckets int, days string"
        if days is not None:
            n = self.n_buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            columns = days.select(*self.keys, self.day_col).schema.json()
            self.spark.createDataFrame([(n, columns)], settings).write.mode("ignore").parquet(self.settings_path)
        stored = self.spark.read.schema(settings).parquet(self.settings_path).first()
        if self.n_buckets not in (None, stored["n_buckets"]):
            raise ValueError(f"store at {self.root} uses {stored['n_buckets']} buckets, not {self.n_buckets}")
        self.n_buckets = stored["n_buckets"]
        self._schema = T.StructType.fromJson(json.loads(stored["days"])).add(LOAD_ID, T.StringType()).add(BUCKET, T.IntegerType())

    def _bucketed(self, days: DataFrame, *more: str) -> DataFrame:
        """Distinct days with their bucket, each bucket in one task, sorted by key inside it: Parquet statistics then let
        a scan for a few entities skip the row groups of the others."""
        return (days.select(*more, *self.keys, self.day_col).distinct()
                .withColumn(BUCKET, entity_bucket(self.keys, self.n_buckets))
                .repartitionById(self.n_buckets, F.col(BUCKET)).sortWithinPartitions(*more, BUCKET, *self.keys, self.day_col))

    def add(self, days: DataFrame, load_id: str) -> list[int] | None:
        """Store the distinct days of one load and return the buckets to refresh in derived tables.

        A load that the store already has is replaced as a whole. If it was settled, only the buckets of entities that gain or
        lose a day are returned. If it was not, an earlier attempt may have stopped half-way, so the answer is None:
        every bucket. ``load_id`` is used as a folder name, so it is limited to letters, digits and ``._-``.
        """
        if not _LOAD_ID.fullmatch(load_id):
            raise ValueError(f"load id {load_id!r} may hold only letters, digits and ._-")
        self.open(days)
        path = f"{self.days_path}/{LOAD_ID}={load_id}"
        changed = None
        again = self._exists(path)
        if again and self._is_settled(load_id):
            stored = self._read_days().where(F.col(LOAD_ID) == load_id).select(*self.keys, self.day_col)
            # Both sides hold a day once, so a day on one side alone is counted once.
            changed = self._buckets_of(
                stored.unionByName(days.select(*self.keys, self.day_col).distinct())
                .groupBy(*self.keys, self.day_col).count().where("count = 1")
                .select(entity_bucket(self.keys, self.n_buckets).alias(BUCKET)))
            if not changed:
                return changed
            self._mark([load_id], False)
        self._bucketed(days).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(path)
        if again:
            return changed
        # The folders just written name the buckets.
        return self._buckets_of(self._read_days().where(F.col(LOAD_ID) == load_id))

    def add_all(self, days: DataFrame) -> None:
        """Replace all loads of the store by ``days``, whose column ``load_id`` names the load of each. Refresh every bucket then."""
        self.open(days)
        (self._bucketed(days, LOAD_ID).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(LOAD_ID, BUCKET).parquet(self.days_path))

    def settle(self, *load_ids: str) -> None:
        """Record that the derived tables reflect these loads, so that one sent again can be compared with what it held."""
        self._mark(load_ids, True)

    def _mark(self, load_ids: Sequence[str], settled: bool) -> None:
        marks = self.spark.createDataFrame([(i, settled) for i in load_ids], f"{LOAD_ID} string, settled boolean")
        overwrite_partitions(marks.coalesce(1), f"{self.root}/settled", [LOAD_ID], shuffle=False)

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.schema("n int").parquet(path)
            return True
        except AnalysisException:  # the folder does not exist
            return False

    def _is_settled(self, load_id: str) -> bool:
        path = f"{self.root}/settled/{LOAD_ID}={load_id}"
        return self._exists(path) and not self.spark.read.schema("settled boolean").parquet(path).where("settled").isEmpty()

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        """At most ``n_buckets`` numbers."""
        return sorted(r[0] for r in rows.select(BUCKET).distinct().collect())

    def _read_days(self) -> DataFrame:
        self.open()
        return self.spark.read.schema(self._schema).parquet(self.days_path)

    def days(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Distinct ``(bucket, keys, day)`` over all loads, optionally for some buckets only.

        With a bucket list only those buckets' folders are read. Each bucket goes to a task of its own, once:
        operators keyed by ``(bucket, keys)`` (see ``bucket_keys``) and the bucket-partitioned write of
        a derived table then need no further shuffle.
        """
        stored = self._read_days()
        if buckets is not None:
            stored = stored.where(F.col(BUCKET).isin(list(buckets)))
        return (
            stored.select(BUCKET, *self.keys, self.day_col)
            .repartitionById(self.n_buckets, F.col(BUCKET))
            .distinct()
        )

    def compact_into(self, root: str, load_id: str = "compacted") -> "DayStore":
        """Copy this store's days into a new store at ``root`` as a single load.

        A long-running stream leaves one small partition per bucket and micro-batch;
        reading them all gets slower with time. Compacting writes each bucket's days as one
        partition of a new store; refresh its derived tables with ``buckets=None`` and point
        the stream at it. The old store is left as it is for its owner to retire.
        """
        compacted = DayStore(self.spark, root, self.keys, self.day_col, self.n_buckets)
        compacted.add(self.days().drop(BUCKET), load_id)
        return compacted

    @property
    def bucket_keys(self) -> list[str]:
        """The entity keys with the bucket in front; a bucket is a function of the keys."""
        return [BUCKET, *self.keys]

    def write_derived(self, name: str, df: DataFrame, buckets: Sequence[int] | None) -> None:
        """Replace a derived table, or only its partitions for ``buckets``, which ``df`` then holds.

        ``df`` must carry ``bucket`` and be partitioned by it, as anything computed from
        ``days`` with ``bucket_keys`` is.
        """
        overwrite_partitions(df, self.derived_path(name), [BUCKET], shuffle=False, whole=buckets is None)

    def read_derived(self, name: str, schema: T.StructType, buckets: Sequence[int] | None = None) -> DataFrame:
        """A derived table, or only the partitions of ``buckets``; without rows if none were written."""
        table = self.spark.read.schema(schema).parquet(self.derived_path(name))
        return table if buckets is None else table.where(F.col(BUCKET).isin(list(buckets)))
