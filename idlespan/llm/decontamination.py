"""Benchmark decontamination: short test items found inside long documents.

An item counts as leaked into a document that holds at least 80 % of the item's distinct
five-word shingles. Similarity of whole sets says little when an item is short and a document long,
so the search is for containment: each item is sketched by its smallest shingle hashes (MinHash),
and documents are looked up by size, against only those items small enough to fit. A sketch
keeps one hash more than a leaked item may lack, so that a document with none of them can't hold 80 %.
Documents that hold one are verified against all of the item's shingles.

An item with fewer than five words leaks where all its words stand in a row. Such a row can be ordinary prose: an item of one word
is found in every document that uses it. In scripts written without spaces each character is a word.
Case and punctuation don't count. NULL and empty texts match nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlespan.llm.common import SHINGLE_WORDS, distinct_per_row, flat_lists, shingles, word_hashes

#: Code points of scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{2FDF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
#: Words of texts with such scripts, whose letters stand alone.
LETTER_OR_WORD = rf"[\p{{L}}\p{{N}}&&[{UNSPACED}]]\p{{M}}*|[\p{{L}}\p{{N}}\p{{M}}&&[^{UNSPACED}]]+"

CONTAINED = 0.8
#: Items are searched in blocks of about this many shingles, which every task holds in memory.
BLOCK_SHINGLES = 1 << 19


class ItemIndex:
    """Sketches of a block of items, in partitions by size; items too short for a shingle by their number of words.

    ``items`` has the id of each, its number of words, and its distinct shingles in ascending order.
    """

    def __init__(self, items: list[tuple[int, int, np.ndarray]]) -> None:
        self.ids = [i for i, _, _ in items]
        self.sets = [s for _, _, s in items]
        n_words = np.array([n for _, n, _ in items])
        self.short = {}
        for n in range(1, SHINGLE_WORDS):
            members = np.flatnonzero(n_words == n)
            if len(members):
                hashes = np.array([self.sets[m][0] for m in members])
                order = np.argsort(hashes, kind="stable")
                self.short[n] = hashes[order], members[order]
        sizes = np.array([len(s) for s in self.sets])
        magnitudes = np.where(n_words < SHINGLE_WORDS, -1, np.log2(sizes).astype(int))
        self.partitions = []
        for magnitude in np.unique(magnitudes[magnitudes >= 0]):
            members = np.flatnonzero(magnitudes == magnitude)
            # Shingle sets are in ascending order, so a sketch is the beginning of one.
            sketches = [self.sets[m][:len(self.sets[m]) - self.needed(len(self.sets[m])) + 1] for m in members]
            hashes = np.concatenate(sketches)
            owners = np.repeat(members, [len(s) for s in sketches])
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[hashes & np.uint64(0xFFFFF)] = True
            self.partitions.append((self.needed(sizes[members].min()), hashes[order], owners[order], seen))

    @staticmethod
    def needed(size: int) -> int:
        """Shingles of an item of ``size`` shingles that a document must hold."""
        return int(np.ceil(CONTAINED * size - 1e-9))

    def search(self, words: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(row, item, shared shingles) of every item that a row's text holds."""
        values, starts = distinct_per_row(*shingles(words, offsets))
        sizes = np.diff(starts)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        pairs = set()
        for least, hashes, owners, seen in self.partitions:
            maybe = np.flatnonzero(seen[values & np.uint64(0xFFFFF)])
            maybe = maybe[sizes[rows[maybe]] >= least]
            low = np.searchsorted(hashes, values[maybe], side="left")
            high = np.searchsorted(hashes, values[maybe], side="right")
            for at in np.flatnonzero(high > low):
                pairs.update((int(rows[maybe[at]]), int(o)) for o in owners[low[at]:high[at]])
        found = []
        for row, item in sorted(pairs):
            own = values[starts[row]:starts[row + 1]]
            wanted = self.sets[item]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int((own[at] == wanted).sum())
            if shared >= self.needed(len(wanted)):
                found.append((row, item, shared))
        for n, (hashes, owners) in self.short.items():
            runs, starts = distinct_per_row(*shingles(words, offsets, n))
            low, high = np.searchsorted(hashes, runs, side="left"), np.searchsorted(hashes, runs, side="right")
            for at in np.flatnonzero(high > low):
                row = int(np.searchsorted(starts, at, side="right")) - 1
                found += [(row, int(o), 1) for o in owners[low[at]:high[at]]]
        return found


def _words(text: Column) -> Column:
    """Hashes of a text's words, in order. The slower search for single letters runs only where a text has some."""
    return F.when(text.rlike(f"[{UNSPACED}]"), word_hashes(text, LETTER_OR_WORD)).otherwise(word_hashes(text))


def item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The items, a bounded block at a time. Rows that repeat an ``item_id`` are items of their own."""
    block, held = [], 0
    for row in benchmark.select("item_id", _words(F.col("text")).alias("words")).toLocalIterator():
        words = np.array(row["words"], np.int64)
        if not len(words):
            continue
        values, _ = distinct_per_row(*shingles(words, np.array([0, len(words)]), min(len(words), SHINGLE_WORDS)))
        block.append((row["item_id"], len(words), values))
        held += len(values)
        if held >= BLOCK_SHINGLES:
            yield ItemIndex(block)
            block, held = [], 0
    if block:
        yield ItemIndex(block)


def _searched(docs: DataFrame, schema: T.StructType, index: ItemIndex,
              out: Callable[[pa.RecordBatch, list[tuple[int, int, int]]], pa.RecordBatch]) -> DataFrame:
    """Run ``out`` on each batch of ``docs`` and what the index finds in its texts."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words, offsets = flat_lists(part["__words"])
                yield out(part.drop_columns(["__words"]), shared.value.search(words, offsets))

    return docs.withColumn("__words", _words(F.col("text"))).mapInArrow(run, schema)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every item that a document holds: ``doc_id``, ``item_id``, ``n_shared`` shingles and ``containment``."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("item_id", T.LongType()),
                           T.StructField("n_shared", T.IntegerType()), T.StructField("containment", T.DoubleType())])
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_blocks(benchmark):
        ids, sizes = index.ids, [len(s) for s in index.sets]

        def report(batch, hits, ids=ids, sizes=sizes):
            keys = batch["doc_id"].take(pa.array([r for r, _, _ in hits], pa.int64()))
            return pa.record_batch(
                [keys, pa.array([ids[i] for _, i, _ in hits], pa.int64()), pa.array([n for _, _, n in hits], pa.int32()),
                 pa.array([n / sizes[i] for _, i, n in hits], pa.float64())], ["doc_id", "item_id", "n_shared", "containment"])
        found = found.unionByName(_searched(texts, schema, index, report))
    return found


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item. Rows are tested where they lie, without a shuffle."""
    def keep(batch, hits):
        clean = np.ones(batch.num_rows, bool)
        clean[[r for r, _, _ in hits]] = False
        return batch.filter(pa.array(clean))

    for index in item_blocks(benchmark):
        docs = _searched(docs, docs.schema, index, keep)
    return docs
