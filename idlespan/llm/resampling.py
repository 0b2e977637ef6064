"""Drawing documents that resemble a target: importance resampling over hashed word runs.

Runs of up to ``longest`` words are hashed into buckets. A bucket that the target texts use more than the documents do adds to
a document's weight, one that they use less takes from it. Gumbel noise from a hash of the document's id turns the weights into a
random draw without replacement that is the same on every run: the documents with the highest sums are drawn.

A batch of texts is searched as one: the texts are joined by byte 0xFF, which UTF-8 never uses, one regular expression finds
all words and separators, and binary search in the separators' places tells each word's document. Word runs that cross into
another document are masked out before buckets are counted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlespan.llm.common import Scratch, binary_rows
from idlespan.operators.ranks import saved_in_order, with_position

#: Words are digits, small letters and all that isn't ASCII; a separator is found like a word.
WORD_OR_SEPARATOR = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")
BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
#: Words whose bucket one worker remembers; beyond this its memory starts afresh.
REMEMBERED = 1_000_000


class WordBuckets(dict):
    """The bucket of each word met so far; -1 for the separator."""

    def __init__(self, buckets: int) -> None:
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = -1 if word == b"\xff" else zlib.crc32(word) % self.buckets
        return found


def batch_features(texts: list[bytes], known: WordBuckets, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the word runs of all texts, where each text's begin among them, and each text's number of words."""
    words = WORD_OR_SEPARATOR.findall(b"\xff".join([*texts, b""]).lower())
    single = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    ends = np.flatnonzero(single < 0)
    text_of = np.searchsorted(ends, np.arange(len(words)))
    owners, buckets = [text_of[single >= 0]], [single[single >= 0]]
    for n in range(2, longest + 1):
        runs = map(b" ".join, zip(*(words[i:] for i in range(n))))
        found = np.fromiter((zlib.crc32(r) % known.buckets for r in runs), np.int64, max(len(words) - n + 1, 0))
        first, last = text_of[:len(found)], text_of[n - 1:][:len(found)]
        whole = (first == last) & (single[n - 1:][:len(found)] >= 0)
        owners.append(first[whole])
        buckets.append(found[whole])
    owner, bucket = np.concatenate(owners), np.concatenate(buckets)
    if longest > 1:
        bucket = bucket[np.argsort(owner, kind="stable")]
    counts = np.bincount(owner, minlength=len(texts))
    return bucket, np.concatenate([[0], np.cumsum(counts)]), np.bincount(owners[0], minlength=len(texts))


def word_run_features(docs: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, features``: the buckets of each whole text's word runs as 32-bit integers, repeats kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordBuckets(buckets)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found, starts, n_words = batch_features(part["text"].to_pylist(), known, longest)
                yield pa.record_batch([part["doc_id"], pa.array(n_words), binary_rows(found.astype("<u4"), starts)],
                                      ["doc_id", "n_words", "features"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n_words bigint, features binary")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, n``: how often all texts use each bucket that occurs. Each task counts before anything moves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row in batch["features"]:
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return features.select("features").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """What one use of each bucket adds to a weight: 1,000 times the logarithm of its share in the target over that in
    the documents, rounded down. One is added to every count. The table has ``buckets`` rows, so the driver holds it."""
    both = (documents.select("bucket", F.col("n").alias("s"), F.lit(0).alias("t"))
            .unionByName(target.select("bucket", F.lit(0).alias("s"), F.col("n").alias("t")))
            .groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t")).toArrow())
    s, t = np.zeros(buckets), np.zeros(buckets)
    at = both["bucket"].to_numpy()
    s[at], t[at] = both["s"].to_numpy(), both["t"].to_numpy()
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              buckets: int = BUCKETS, longest: int = 1, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those like ``target`` more often.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Returns every document: ``doc_id, n_features, weight, score,
    rank`` (from 1, in falling order of ``score``, ties to the smaller id; NULL if not drawn). NULL and empty texts have no features and a weight of 0.
    Rows that repeat a ``doc_id`` share their noise and are drawn each on its own.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    features = scratch.save(word_run_features(docs, buckets, longest), "features")
    wanted = word_run_features(target.select(F.lit(0).alias("doc_id"), "text"), buckets, longest)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(row.as_buffer(), "<u4") for row in batch["features"]]
            yield pa.record_batch(
                [batch["doc_id"], batch["n_words"], pa.array([len(f) for f in found], pa.int64()),
                 pa.array([int(gains[f].sum()) for f in found], pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296)))
    scored = scratch.save(features.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
                          .withColumn("score", F.col("weight") + noise), "scored")
    eligible = scored.where(F.col("n_words") >= least_words)
    order = [F.desc("score"), F.col("doc_id"), F.col("weight"), F.col("n_features")]
    ranked = with_position(saved_in_order(eligible, f"{scratch.folder}/ranked", order))
    drawn = F.col("position") < F.floor(F.col("rows") * percent / 100)
    return (ranked.withColumn("rank", F.when(drawn, F.col("position") + 1))
            .unionByName(scored.where(F.col("n_words") < least_words), allowMissingColumns=True)
            .select("doc_id", "n_features", "weight", "score", "rank"))
