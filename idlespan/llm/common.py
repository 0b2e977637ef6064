"""What several of the text operators share: staging tables in the shared folder, dealing rows
into ranges of their key, hashing words and shingles, and finding connected groups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idlespan.session import new_job_dir

#: A word is a run of letters, digits and combining marks; case is ignored.
WORD = r"[\p{L}\p{N}\p{M}]+"
SHINGLE_WORDS = 5
#: Places among which a join spreads the rows of one key.
SPREAD = 32

_PRIME = np.uint64(0x9E3779B97F4A7C15)


class Scratch:
    """Tables that one run of a job writes under the shared checkpoint folder.

    Writing a table cuts its lineage: an executor lost later costs only a re-read, and a table
    that feeds several steps is computed once.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = new_job_dir(spark, job)

    def save(self, df: DataFrame, step: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = f"{self.folder}/{step}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *steps: str) -> None:
        """Delete tables that this object saved and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for step in steps:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{step}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class KeyRanges:
    """Splits the values of a numeric key into ranges with about as many rows each.

    ``starts`` holds the first key of each range, at most one per shuffle partition; each is a
    key that occurs, so no range is empty. Rows with a NULL key belong to the first range.
    """

    def __init__(self, df: DataFrame, key: str, n: int | None = None) -> None:
        n = n or shuffle_partitions(df.sparkSession)
        shares = [i / n for i in range(n)]
        found = df.agg(F.percentile_approx(key, shares, 10 * n)).first()[0]
        self.starts = sorted(set(found or [0]))

    def __len__(self) -> int:
        return len(self.starts)

    def range_of(self, key: Column) -> Column:
        """Number of the range that holds ``key``, by binary search."""
        starts = F.lit(self.starts)
        steps = [1 << b for b in reversed(range(len(self.starts).bit_length()))]
        return F.aggregate(
            F.lit(steps), F.lit(0),
            lambda at, step: F.when(F.get(starts, at + step) <= key, at + step).otherwise(at))


def word_hashes(text: Column, word: str = WORD) -> Column:
    """A 64-bit hash of each word of a text, in order; NULL text has no words."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(word), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of an Arrow list column in one array, and where each row starts in it."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]]
    return values, offsets - offsets[0]


def shingles(words: np.ndarray, offsets: np.ndarray, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``k``-word shingles of each row, with repeats, and where each row starts.

    A text with fewer than ``k`` words has one shingle of all its words; one without words has none.
    """
    words = words.view(np.uint64)
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - k + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(starts[-1]) - np.repeat(starts[:-1] - offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    out = np.zeros(len(at), np.uint64)
    for j in range(k):
        inside = at + j < ends
        out = out * _PRIME + np.where(inside, words[np.minimum(at + j, max(len(words) - 1, 0))], np.uint64(j)) if len(at) else out
    return mix(out), starts


def distinct_per_row(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and where each row starts."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    first = np.ones(len(values), bool)
    first[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    counts = np.bincount(rows[first], minlength=len(starts) - 1)
    return values[first], np.concatenate([[0], np.cumsum(counts)])


def binary_rows(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Slices of an array as an Arrow column of bytes."""
    ends = np.asarray(starts, np.int64) * values.itemsize
    raw = np.ascontiguousarray(values)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(ends), pa.py_buffer(raw)]).cast(pa.binary())


def spread_join(many: DataFrame, one: DataFrame, key: str, by: str) -> DataFrame:
    """Join ``one``, which has one row for each ``key``, to ``many``, where a single key may have most rows.

    Rows of a key are dealt to SPREAD places by their column ``by``, and its row of ``one`` goes to each of them.
    """
    place = F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")
    return (many.withColumn("__place", place)
            .join(one.withColumn("__place", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))), [key, "__place"]).drop("__place"))


def connected_groups(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Smallest member of the connected group of each node: columns ``node``, ``group``.

    ``edges`` has columns ``a`` and ``b``. In each step every node points its neighbours at the
    smallest node it knows (large star), then its own smaller neighbours at each other's smallest
    (small star), until nothing changes; the number of steps grows with the logarithm of a
    group's width. Only edges move, pre-aggregated by node, and no group meets in one task.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = scratch.save(edges.where("a <> b").distinct(), f"{name}-0")
    step, before = 0, None
    while True:
        near = both(links)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = spread_join(near.where("b > a"), least, "a", "b").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = larger.where("a <> b").distinct()
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (down.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionByName(low.select("a", F.col("low").alias("b"))))
        step += 1
        links = scratch.save(smaller.where("a <> b").distinct(), f"{name}-{step}")
        scratch.remove(f"{name}-{step - 1}")
        # Two independent hashes, about 100 bits together, tell the links of two steps apart.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40)), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == before or not now[0]:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("group"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("group"))).distinct())
