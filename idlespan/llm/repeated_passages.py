"""Removal of passages that occur earlier in the corpus, found with suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a document with a smaller id,
or further up in the same one. Strings never cross documents.

A corpus is too large for one suffix array, and most of it never repeats. So texts are first cut into
stretches of string starts that share an anchor, the smallest hash of a ``GRAM``-byte gram in the string: equal strings
have equal anchors. Stretches that are the same byte for byte repeat as a whole. Different stretches with the same anchor may
share strings: those are gathered by anchor, and a suffix array of each small collection finds the
strings they share. An anchor found in very many texts would gather too much in one place: its
strings go by their own hash instead, one by one. A sample tells which anchors these are; it
decides where strings meet, never whether they do.

NULL and empty texts have nothing to remove. Rows without ``doc_id`` are left out; ids should be unique, and a row
that repeats one loses what either row would lose.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlespan.llm.common import Scratch, mix, shuffle_partitions
from idlespan.llm.suffix_arrays import common_prefixes, packed, suffix_array

LENGTH = 100
GRAM = 32
#: Texts are cut, and collections sorted, about this many bytes at a time.
CHUNK = 1 << 21
#: Share of documents sampled for common anchors, and the share of them that makes an anchor common.
SAMPLE, COMMON = 0.02, 0.005

_random = np.random.default_rng(11)
_BYTES = _random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_UNBASE = pow(_BASE, -1, 1 << 64)
_POSITION = np.uint64((1 << 31) - 1)

STRETCHES = "key bigint, content bigint, doc_id bigint, start int, n int"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Hashes:
    """Hashes of any slices of some bytes, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), dtype=np.uint64))
        self.undo = _powers(_UNBASE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.undo[starts])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of string starts with one anchor: ``key``, ``content``, ``text``, ``start``, ``n``, and the slice hashes.

    ``data`` holds texts one after another, text i from offsets[i]; ``start`` counts in ``data``.
    """
    hashes = _Hashes(data)
    last = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])  # end of each text's string starts
    counts = last - offsets[:-1]
    total = int(counts.sum())
    if not total:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none, hashes
    grams = np.arange(len(data) - GRAM + 1)
    keys = (hashes(grams, grams + GRAM) & ~_POSITION) | grams.astype(np.uint64)
    width, have = LENGTH - GRAM + 1, 1
    while have < width:  # smallest key of ever wider windows
        step = min(have, width - have)
        keys = np.minimum(keys[:-step], keys[step:])
        have += step
    starts = np.arange(total) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    anchors = (keys[starts] & _POSITION).astype(np.int64)
    begins = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)))
    n = np.diff(np.append(begins, total))
    start, anchor = starts[begins], anchors[begins]
    texts = np.searchsorted(offsets, start, side="right") - 1
    return hashes(anchor, anchor + GRAM), hashes(start, start + n + LENGTH - 1), texts, start, n, hashes


def _not_first(*keys: np.ndarray) -> np.ndarray:
    """Marks rows that come after another one with the same ``keys``, rows being in order of precedence."""
    order = np.lexsort(keys)
    same = np.ones(len(order), bool)
    for key in keys:
        same[1:] &= key[order][1:] == key[order][:-1]
    out = np.zeros(len(order), bool)
    out[order[1:]] = same[1:]
    return out


def _joined(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of the same document that follow each other, as one."""
    order = np.lexsort((start, doc))
    doc, start, n = doc[order], start[order], n[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1]))[:len(doc)])
    return doc[first], start[first], np.add.reduceat(n, first) if len(first) else n


def _rows(key, content, doc, start, n) -> pa.RecordBatch:
    whole = lambda x: None if x is None else np.ascontiguousarray(x).view(np.int64)
    none = pa.nulls(len(doc), pa.int64())
    return pa.record_batch(
        [none if key is None else pa.array(whole(key)), none if content is None else pa.array(whole(content)),
         pa.array(doc), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], ["key", "content", "doc_id", "start", "n"])


def _text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and offsets of some whole texts at a time, in ascending order of id."""
    for batch in batches:
        batch = batch.take(pa.compute.sort_indices(batch["doc_id"]))
        column = batch["text"].cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        ids, at = batch["doc_id"].to_numpy(), 0
        while at < len(ids):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK, side="right")) - 1)
            yield ids[at:to], data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
            at = to


def _cut(common: np.ndarray):
    """Cuts texts into stretches. Rows without ``content`` are known to repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in _text_chunks(batches):
            key, content, text, start, n, hashes = stretches(data, offsets)
            again = _not_first(content, key)
            everywhere = np.isin(key, common) & ~again
            if everywhere.any():  # one string at a time
                size = n[everywhere]
                single = np.arange(size.sum()) + np.repeat(start[everywhere] - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
                own = hashes(single, single + LENGTH)
                parts = [(key, own), (content, mix(own)), (text, np.repeat(text[everywhere], size)), (start, single), (n, np.ones(len(single), np.int64))]
                # What repeats a stretch that is now split still repeats as a whole.
                parts.append((again, np.zeros(len(single), bool)))
                key, content, text, start, n, again = (np.concatenate([old[~everywhere], new]) for old, new in parts)
                order = np.argsort(start, kind="stable")
                key, content, text, start, n, again = (x[order] for x in (key, content, text, start, n, again))
                again |= _not_first(content, key)
            doc, start = ids[text], start - offsets[text]
            new = ~again
            yield _rows(key[new], content[new], doc[new], start[new], n[new])
            repeated = _joined(doc[again], start[again], n[again])
            yield _rows(mix(repeated[0].astype(np.uint64)), None, *repeated)
    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finds stretches that repeat as a whole, and those that share their anchor with a different one.

    Keeps ``key`` for the latter only; the others it returns are known to repeat.
    """
    held = list(batches)
    if not sum(b.num_rows for b in held):
        return
    table = pa.Table.from_batches(held)
    known = pa.compute.is_null(table["content"])
    repeats, table = table.filter(known), table.filter(pa.compute.invert(known))
    if repeats.num_rows:
        yield _rows(None, None, *(repeats[c].to_numpy() for c in ("doc_id", "start", "n")))
    key, content, doc, start, n = (table[c].to_numpy() for c in table.column_names)
    order = np.lexsort((start, doc, content, key))
    key, content, doc, start, n = (x[order] for x in (key, content, doc, start, n))
    same_key = np.append(False, key[1:] == key[:-1])[:len(key)]
    again = same_key & np.append(False, content[1:] == content[:-1])[:len(key)]
    yield _rows(None, None, *_joined(doc[again], start[again], n[again]))
    key, doc, start, n = (x[~again] for x in (key, doc, start, n))
    near = np.append(False, key[1:] == key[:-1])[:len(key)]
    near |= np.append(near[1:], False)[:len(key)]
    yield _rows(key[near], None, doc[near], start[near], n[near])


def _pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text's open stretches."""
    for batch in batches:
        for i in range(batch.num_rows):
            doc, text, open_ = batch["doc_id"][i].as_py(), batch["text"][i].as_py().encode(), batch["open"][i].as_py()
            yield pa.RecordBatch.from_pylist(
                [{"key": o["key"], "doc_id": doc, "start": o["start"], "n": o["n"], "bytes": text[o["start"]:o["start"] + o["n"] + LENGTH - 1]}
                 for o in open_], schema=_PICKED)


_PICKED = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("n", pa.int32()), ("bytes", pa.binary())])


def shared_strings(doc: np.ndarray, start: np.ndarray, n: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, ...]:
    """Strings of some stretches that start earlier in another, as stretches."""
    lengths = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.uint16) + 1
    begins = np.cumsum(lengths) - lengths
    text[begins + lengths - 1] = 0
    owner = np.repeat(np.arange(len(pieces)), lengths)
    inside = np.arange(len(text)) - begins[owner]
    keys = packed(text)
    order = suffix_array(text, keys, LENGTH)
    order = order[inside[order] < n[owner[order]]]
    string = np.cumsum(common_prefixes(text, keys, order, LENGTH) < LENGTH)
    docs, starts = doc[owner[order]], start[owner[order]] + inside[order]
    by = np.lexsort((starts, docs, string))
    later = by[1:][string[by][1:] == string[by][:-1]]
    return _joined(docs[later], starts[later], np.ones(len(later), np.int64))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts the suffixes of the stretches of some anchors at a time."""
    held, size, now = [], 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= CHUNK and row[0] != now:
                yield _rows(None, None, *_shared(held))
                held, size = [], 0
            now = row[0]
            held.append(row)
            size += len(row[4])
    if held:
        yield _rows(None, None, *_shared(held))


def _shared(rows: list[tuple]) -> tuple[np.ndarray, ...]:
    _, doc, start, n, pieces = zip(*rows)
    return shared_strings(np.array(doc), np.array(start), np.array(n), list(pieces))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removes the strings of each text's ``gone`` stretches."""
    for batch in batches:
        out = []
        for doc, text, gone in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "gone"))):
            data = np.frombuffer(text.encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            for stretch in gone or ():
                edges[stretch["start"]] += 1
                edges[stretch["start"] + stretch["n"] + LENGTH - 1] -= 1
            removed = np.cumsum(edges[:-1]) > 0
            spans = int(np.count_nonzero(removed & ~np.append(False, removed[:-1])[:len(removed)]))
            kept = data[~removed].tobytes()
            out.append((doc, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _KEPT)], _KEPT_NAMES) if out else pa.record_batch(
            [pa.array([], t) for t in _KEPT], _KEPT_NAMES)


_KEPT_NAMES = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
_KEPT = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without what occurs earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` and ``kept`` (the remaining bytes).
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    n = shuffle_partitions(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sample = scratch.save(texts.sample(SAMPLE, seed=5).mapInArrow(_cut(np.zeros(0, np.uint64)), STRETCHES)
                          .where("content IS NOT NULL").select("key", "doc_id"), "sample")
    least = max(8, int(COMMON * sample.agg(F.approx_count_distinct("doc_id")).first()[0]))
    # At most (anchors of a text) / COMMON anchors are that common.
    common = sample.groupBy("key").agg(F.count_distinct("doc_id").alias("texts")).where(F.col("texts") >= least).select("key").collect()
    common = np.array([r[0] for r in common], np.int64).view(np.uint64)
    settled = scratch.save(texts.mapInArrow(_cut(common), STRETCHES).repartition(n, "key").mapInArrow(_settle, STRETCHES).drop("content"), "settled")
    open_ = (settled.where("key IS NOT NULL").groupBy("doc_id")
             .agg(F.collect_list(F.struct("key", "start", "n")).alias("open")))
    shared = (texts.join(open_, "doc_id").select("doc_id", "text", "open")
              .mapInArrow(_pick, "key bigint, doc_id bigint, start int, n int, bytes binary")
              .repartition(n, "key").sortWithinPartitions("key", "doc_id", "start")
              .mapInArrow(_compare, STRETCHES).select("doc_id", "start", "n"))
    gone = (settled.where("key IS NULL").select("doc_id", "start", "n").unionByName(shared)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("gone")))
    return texts.join(gone, "doc_id", "left").select("doc_id", "text", "gone").mapInArrow(
        _without, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
