"""Near-duplicate documents: a Jaccard join on five-word shingles with Bayesian pruning.

Two texts are linked if their sets of shingles have a Jaccard similarity of 0.8 or more.

1. Texts with equal sets are one class; only one of each class, its representative, is compared.
2. Representatives that share a band of MinHash values meet. Pairs are compared some values at a
   time and dropped as soon as the posterior probability of reaching 0.8 is below the tolerance.
3. What is left links families of likely duplicates. The members of a family meet once more with
   their whole sets, and every pair is verified exactly.

With 32 bands of 4 values a pair at 0.8 shares no band once in twenty million. A band or family
of any size is cut into blocks, and each pair of blocks is a task's work of its own, so none is too large
for one; pairs are counted where they are found and never written out.

Case and punctuation don't count. A text with fewer than five words is one shingle; texts without
words have no shingles and are linked to nothing. Rows without ``doc_id`` are left out; rows that repeat one
count as copies if their texts are equal. Ids should name one text: of different texts under one id, ``distinct_documents`` keeps one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from idlespan.llm.common import (
    Scratch, binary_rows, connected_groups, distinct_per_row, flat_lists, mix, shingles, shuffle_partitions, spread_join,
    word_hashes)

SIMILAR = 0.8
BANDS, BAND_VALUES = 32, 4
#: Values compared between two looks at the posterior, and the probability below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-9
#: Most members that a block of a band or family has, on average.
BLOCK = 512

_VALUES = BANDS * BAND_VALUES
_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, _VALUES, np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, _VALUES, np.uint64)


def least_matches(similar: float = SIMILAR, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the matches that keep a pair in play.

    Before any comparison each similarity is as likely as any other. After m matches in n values
    its density is proportional to s^m (1 - s)^(n - m), summed here over a fine grid.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = {}
    for n in range(STEP, _VALUES + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log1p(-s)
            density = np.exp(log - log.max())
            if density[s >= similar].sum() / density.sum() >= tolerance:
                out[n] = m
                break
    return out


_LEAST = least_matches()


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of each row's set; rows must not be empty."""
    out = np.empty((len(starts) - 1, _VALUES), np.uint32)
    for first in range(0, len(out), 64):  # some rows at a time stay in the processor's cache
        last = min(first + 64, len(out))
        part = values[starts[first]:starts[last]]
        at = starts[first:last] - starts[first]
        for j in range(_VALUES):
            out[first:last, j] = np.minimum.reduceat((part * _FACTORS[j] + _SHIFTS[j]) >> np.uint64(32), at)
    return out


def likely_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two blocks of signatures that may reach the similarity, after incremental comparison."""
    a, b = (x.reshape(-1) for x in np.indices((len(left), len(right)), np.int32))
    matches = np.zeros(len(a), np.int16)
    for n in range(STEP, _VALUES + 1, STEP):
        matches += (left[a, n - STEP:n] == right[b, n - STEP:n]).sum(1, dtype=np.int16)
        stay = matches >= _LEAST[n]
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two blocks of sets whose Jaccard similarity reaches the threshold, computed exactly."""
    codes, index = np.unique(np.concatenate(right), return_inverse=True)
    sizes = np.array([len(s) for s in right])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    found = []
    for i, own in enumerate(left):
        present = np.zeros(len(codes), bool)
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        present[at[codes[at] == own]] = True
        shared = np.add.reduceat(present[index], starts, dtype=np.int64)
        hits = np.flatnonzero(shared >= SIMILAR * (len(own) + sizes - shared) - 1e-9)
        found.append(np.stack([np.full(len(hits), i), hits]))
    return tuple(np.concatenate(found, 1))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row of each row's connected group."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _compared(members: DataFrame, pairs: Callable, decode: Callable[[list[bytes]], Sequence]) -> DataFrame:
    """Compare all pairs within each group: columns ``a``, ``b`` and ``links``.

    ``members`` has ``meeting`` (its group), ``n`` (the group's members), ``doc_id``, ``weight`` and ``payload``. A group of several
    blocks is compared a pair of blocks at a time, each by itself, so a member goes to as many places as there are
    blocks. Each linked member ``a`` is reported once for each place, with one member ``b`` that it is connected to
    there and the weight of all it is linked to.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = (members.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(3)), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select(F.xxhash64("meeting", F.least("block", "other"), F.greatest("block", "other")).alias("place"),
                   F.signum(F.col("other") - F.col("block")).cast("int").alias("side"), "doc_id", "weight", "payload")
           .repartition(shuffle_partitions(members.sparkSession), "place").sortWithinPartitions("place", "side", "doc_id"))

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        sides, ids, weights, loads = zip(*rows)
        ids, weights, decoded = np.array(ids, np.int64), np.array(weights), decode(loads)
        a = b = np.zeros(0, np.int64)
        if sides[0] == 0:  # one block with itself
            a, b = pairs(decoded, decoded)
            a, b = a[a < b], b[a < b]
        elif sides[0] != sides[-1]:
            cut = sides.index(1)
            a, b = pairs(decoded[:cut], decoded[cut:])
            b = b + cut
        links = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
        linked = np.flatnonzero(links)
        low = ids[_roots(len(ids), a, b)]
        return pa.record_batch([pa.array(ids[linked]), pa.array(low[linked]), pa.array(links[linked].astype(np.int64))], ["a", "b", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows = None, []
        for batch in batches:
            for place, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if place != now:
                    if len(rows) > 1:
                        yield compare(rows)
                    now, rows = place, []
                rows.append(row)
        if len(rows) > 1:
            yield compare(rows)

    return met.mapInArrow(run, "a bigint, b bigint, links bigint")


def _shingle_sets(docs: DataFrame, schema: str, out: Callable[..., pa.RecordBatch]) -> DataFrame:
    """Run ``out`` on the ids and shingle sets of some texts at a time; those without words get NULLs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                empty = pc.equal(pc.list_value_length(part["words"]), 0)
                blank, part = part.filter(empty), part.filter(pc.invert(empty))
                if part.num_rows:
                    found = out(part["doc_id"], *distinct_per_row(*shingles(*flat_lists(part["words"]))))
                    yield found
                if blank.num_rows:
                    yield pa.RecordBatch.from_pylist([{"doc_id": i} for i in blank["doc_id"].to_pylist()], schema=arrow)

    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), word_hashes(F.col("text")).alias("words"))
    return texts.mapInArrow(run, schema)


def _sketch(ids: pa.Array, values: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Two hashes of each whole set, which equal sets share, and 16 bits of each MinHash value."""
    once = mix(values)
    keys = [np.add.reduceat(once, starts[:-1]), np.bitwise_xor.reduceat(mix(once), starts[:-1])]
    found = signatures(values, starts).astype(np.uint16)
    return pa.record_batch(
        [ids, *(pa.array(k.view(np.int64)) for k in keys), binary_rows(found.reshape(-1), np.arange(len(found) + 1) * _VALUES)],
        ["doc_id", "k1", "k2", "signature"])


def _likely_links(heads: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs that share a band and survive the comparison of MinHash values, as links to a smaller member."""
    width = BAND_VALUES * 2
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width))))
    banded = scratch.save(heads.select("doc_id", F.explode(keys).alias("meeting")), "bands")
    # Close texts share many bands; bands with the same members need to meet only once.
    # Two independent hashes tell members apart, about 100 bits together.
    total, parity = F.sum(F.xxhash64("doc_id") % (1 << 40)), F.bit_xor(F.xxhash64("doc_id", F.lit(1)))
    meetings = (banded.groupBy("meeting").agg(F.count("*").alias("n"), total.alias("total"), parity.alias("parity")).where("n > 1")
                .groupBy("n", "total", "parity").agg(F.min("meeting").alias("meeting")))
    met = (banded.join(meetings, "meeting")
           .join(heads.select("doc_id", F.col("signature").alias("payload")), "doc_id").withColumn("weight", F.lit(1)))
    read = lambda loads: np.frombuffer(b"".join(loads), np.uint16).reshape(-1, _VALUES)
    return _compared(met, likely_pairs, read).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class and links of every document: ``doc_id``, ``class_id``, ``n_links``, ``n_copies``.

    ``class_id`` is the smallest ``doc_id`` among the documents connected by links. ``n_links`` counts the other documents at a
    similarity of 0.8 or more, ``n_copies`` those among them with the same shingles.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sketches = scratch.save(_shingle_sets(docs, "doc_id bigint, k1 bigint, k2 bigint, signature binary", _sketch), "sketches")
    classes = scratch.save(
        sketches.where("k1 IS NOT NULL").groupBy("k1", "k2")
        .agg(F.min(F.struct("doc_id", "signature")).alias("head"), F.count("*").alias("copies"))
        .select("k1", "k2", "head.*", "copies"), "classes")
    heads = classes.select("doc_id", "signature")
    families = connected_groups(_likely_links(heads, scratch), scratch, "likely")
    sizes = families.groupBy("group").agg(F.count("*").alias("n"))
    families = scratch.save(spread_join(families, sizes, "group", "node").join(classes.select(F.col("doc_id").alias("node"), "copies"), "node"), "families")

    def whole(ids: pa.Array, values: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([ids, binary_rows(values, starts)], ["doc_id", "payload"])

    members = families.select(F.col("node").alias("doc_id"), F.col("group").alias("meeting"), "n", F.col("copies").alias("weight"))
    texts = docs.join(members.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = _shingle_sets(texts, "doc_id bigint, payload binary", whole).where("payload IS NOT NULL").join(members, "doc_id")
    unpack = lambda loads: [np.frombuffer(x, np.uint64) for x in loads]
    links = scratch.save(_compared(sets, similar_pairs, unpack), "links")
    groups = connected_groups(links.select("a", "b"), scratch, "linked").withColumnRenamed("node", "doc_id")
    counts = links.groupBy(F.col("a").alias("doc_id")).agg(F.sum("links").alias("links"))
    known = (classes.drop("signature").join(groups, "doc_id", "left").join(counts, "doc_id", "left")
             .select("k1", "k2", F.coalesce("group", "doc_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), (F.col("copies") - 1).alias("n_copies")))
    return sketches.join(known, ["k1", "k2"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(0)).alias("n_copies"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest ``doc_id``. Rows without ``doc_id`` stay."""
    repeated = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    named = docs.where("doc_id IS NOT NULL").join(repeated, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
