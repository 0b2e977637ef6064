"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its features are (square roots of) shares of character classes, repeated words and
length, of the line itself and of the lines before and after it; the chain adds how often good and
bad lines follow each other. Forward-backward gives each line's probability of being bad, and the
average weighted by line length, calibrated on labelled documents, gives the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from idlespan.llm.common import Scratch, flat_lists
from idlespan.llm.toxicity import fold

#: Most labelled documents that a model is fitted on.
LABELLED_TEXTS = 6_000
THRESHOLD = 0.5

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b".,;:?'\"()-", b"!", b"|", b"#$%&*+<=>@[\\]^_`{}~/"]
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _i, _chars in enumerate(_CLASSES):
    _CLASS[np.frombuffer(_chars, np.uint8)] = _i
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\r\n\x0b\x0c", np.uint8))
_POWERS = np.random.default_rng(1).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)

#: Features of one line: character classes, words that repeat the one before, length, emptiness.
LINE_FEATURES = len(_CLASSES) + 3
#: With the neighbours', whether the line is the first or last, and a constant.
FEATURES = 3 * LINE_FEATURES + 3


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines of some texts, and where each text's lines start.

    ``data`` holds the texts' UTF-8 bytes one after another, text i from offsets[i]. Every text has at least one line.
    """
    offsets = offsets.astype(np.int64) - offsets[0]
    data = np.append(data, np.uint8(10))
    breaks = np.flatnonzero(data[:-1] == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    # A break at a text's last byte opens an empty line there, before the next text's first.
    first = np.searchsorted(breaks + 1, offsets[:-1], side="right") + np.arange(len(offsets) - 1)
    ends = np.append(starts[1:], len(data) - 1)
    ends = np.maximum(ends - ((ends > starts) & (data[ends - 1] == 10)), starts)
    lengths = ends - starts
    kinds = np.zeros((len(starts), LINE_FEATURES))
    filled = np.flatnonzero(lengths)
    cuts = np.stack([starts[filled], ends[filled]], 1).reshape(-1)
    share = lambda marks, dtype=np.int64: np.add.reduceat(marks, cuts, dtype=dtype)[::2] if len(cuts) else np.zeros(0)
    classes = _CLASS[data]
    for i in range(len(_CLASSES)):
        kinds[filled, i] = np.sqrt(share(classes == i) / lengths[filled])
    space = _SPACE[data]
    opens = ~space & np.concatenate([[True], space[:-1]])
    opens[starts[filled]] |= ~space[starts[filled]]
    at = np.flatnonzero(opens)
    if len(at):
        word = np.cumsum(opens) - 1
        inside = np.arange(len(data)) - at[np.maximum(word, 0)]
        values = np.where(space, np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * _POWERS[inside & 63])
        codes = np.add.reduceat(values, at)
        again = np.zeros(len(data), bool)
        again[at[1:]] = codes[1:] == codes[:-1]
        again[starts] = False
        kinds[filled, -3] = np.sqrt(share(again) / np.maximum(share(opens), 1))
    kinds[:, -2] = np.log1p(lengths) / 8
    kinds[:, -1] = lengths == 0
    is_first, is_last = np.zeros(len(starts)), np.zeros(len(starts))
    is_first[first] = 1
    is_last[np.append(first[1:], len(starts)) - 1] = 1
    none = np.zeros((1, LINE_FEATURES))
    before = np.concatenate([none, kinds[:-1]]) * (1 - is_first)[:, None]
    after = np.concatenate([kinds[1:], none]) * (1 - is_last)[:, None]
    features = np.concatenate([kinds, before, after, is_first[:, None], is_last[:, None], np.ones((len(starts), 1))], 1)
    return features, lengths, np.append(first, len(starts))


def marginals(scores: np.ndarray, starts: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` are each line's log-odds of being bad, ``follow[a, b]`` the score of state b after a (0 good, 1 bad).
    Returns each line's probability of being bad, expected transitions, and each chain's log partition.
    """
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = starts[:-1][order], lengths[order]
    move = np.exp(follow)
    local = np.exp(np.stack([-scores, scores], 1) / 2)
    ahead, scale, back = np.empty_like(local), np.empty(len(local)), np.ones_like(local)
    longest = int(lengths[0]) if len(lengths) else 0
    alive = len(lengths) - np.searchsorted(lengths[::-1], np.arange(longest), side="right")
    for t in range(longest):
        at = begin[:alive[t]] + t
        step = local[at] * (ahead[at - 1] @ move if t else 1.0)
        scale[at] = step.sum(1)
        ahead[at] = step / scale[at][:, None]
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = begin[:alive[t]] + t
        reach = local[at] * back[at] / scale[at][:, None]
        back[at - 1] = reach @ move.T
        pairs += ahead[at - 1].T @ reach * move
    bad = ahead[:, 1] * back[:, 1]
    return bad / np.maximum(bad + ahead[:, 0] * back[:, 0], 1e-300), pairs, np.add.reduceat(np.log(scale), starts[:-1])


@dataclass(frozen=True)
class LineModel:
    """Weights of line features, scores of transitions, and the calibration of a text's bad share."""

    weights: np.ndarray
    follow: np.ndarray
    calibration: tuple[float, float]

    def bad_share(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Average probability of a text's lines being bad, weighted by length."""
        features, lengths, starts = line_features(data, offsets)
        return weighted_bad(features, lengths, starts, self.weights, self.follow)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Quality of each text, in (0, 1)."""
        slope, base = self.calibration
        return 1 / (1 + np.exp(-(base + slope * self.bad_share(data, offsets))))


def weighted_bad(features, lengths, starts, weights, follow) -> np.ndarray:
    bad, _, _ = marginals(np.clip(features @ weights, -30, 30), starts, follow)
    weight = lengths + 1.0
    return np.add.reduceat(bad * weight, starts[:-1]) / np.add.reduceat(weight, starts[:-1])


def _adam(value: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        grad = gradient(value)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad ** 2
        value = value - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return value


def fit(features: np.ndarray, lengths: np.ndarray, starts: np.ndarray, good: np.ndarray, rounds: int = 3) -> LineModel:
    """Fit a model to texts labelled as a whole.

    All lines of a good text are good. Those of a bad one start as bad; after each round, lines that
    the model finds good are taken as good, as long as the text keeps one bad line.
    """
    texts = np.repeat(np.arange(len(good)), np.diff(starts))
    bad = ~good[texts]
    size = features.shape[1]
    packed = np.zeros(size + 4)
    for _ in range(rounds):
        inner = np.ones(len(bad), bool)
        inner[starts[:-1]] = False
        at = np.flatnonzero(inner)
        seen = np.bincount(bad[at - 1] * 2 + bad[at], minlength=4).reshape(2, 2)

        def gradient(p: np.ndarray) -> np.ndarray:
            found, pairs, _ = marginals(np.clip(features @ p[:size], -30, 30), starts, p[size:].reshape(2, 2))
            return np.append(features.T @ (found - bad), pairs - seen) / len(good) + 1e-4 * p

        packed = _adam(packed, gradient, 200, 0.1)
        found, _, _ = marginals(np.clip(features @ packed[:size], -30, 30), starts, packed[size:].reshape(2, 2))
        worst = np.maximum.reduceat(found, starts[:-1])
        bad = ~good[texts] & ((found >= 0.5) | (found >= worst[texts]))
    weights, follow = packed[:size], packed[size:].reshape(2, 2)
    share = weighted_bad(features, lengths, starts, weights, follow)

    def calibrate(p: np.ndarray) -> np.ndarray:
        miss = 1 / (1 + np.exp(-(p[1] + p[0] * share))) - good
        return np.array([miss @ share, miss.sum()]) / len(good) + 1e-4 * p
    slope, base = _adam(np.array([-8.0, 4.0]), calibrate, 500, 0.1)
    return LineModel(weights, follow, (float(slope), float(base)))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets


def train(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit a model on at most LABELLED_TEXTS documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). If it has only one kind, every text gets that kind.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    picked = scratch.save(labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
                          .orderBy(F.xxhash64("doc_id")).limit(LABELLED_TEXTS), "picked")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, lengths, starts = line_features(*_bytes_of(batch["text"]))
                lists = lambda v, s: pa.ListArray.from_arrays(pa.array(s, pa.int32()), pa.array(v))
                yield pa.record_batch(
                    [batch["doc_id"], batch["quality"], lists(found.reshape(-1), starts * FEATURES), lists(lengths, starts)],
                    ["doc_id", "quality", "features", "lengths"])

    texts = docs.join(F.broadcast(picked), "doc_id").select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int"), F.coalesce("text", F.lit("")).alias("text"))
    table = texts.mapInArrow(features, "doc_id bigint, quality int, features array<double>, lengths array<bigint>").toArrow()
    scratch.remove("picked")
    table = table.sort_by("doc_id").combine_chunks()
    good = table["quality"].to_numpy() == 1
    if not len(good) or good.all() or not good.any():
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)), (0.0, 4.0 if good.all() else -4.0))
    found, _ = flat_lists(table["features"].chunk(0))
    lengths, starts = flat_lists(table["lengths"].chunk(0))
    return fit(found.reshape(-1, FEATURES), lengths, starts, good)


def score(docs: DataFrame, model: LineModel, out: str = "__quality") -> DataFrame:
    """``docs`` with a column ``out`` in (0, 1); NULL and empty texts are one empty line."""
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = model.scores(*_bytes_of(part["text"].fill_null("")))
                yield pa.record_batch([*part.columns, pa.array(found)], [*part.schema.names, out])

    return docs.mapInArrow(run, schema)


def _model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Learn from the labelled documents of two of three folds of ids."""
    return train(docs, labels.where((fold("doc_id", 3) != 1) & F.col("quality").isNotNull()))


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learnt from two of three folds of ids.

    Returns ``doc_id``, ``held_out`` (in the fold not learnt from), ``score``, ``predicted`` (1 from a score of 0.5).
    """
    return score(docs.select(F.col("doc_id").cast("long"), "text"), _model(docs, labels)).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("__quality").alias("score"),
        (F.col("__quality") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores as good."""
    return score(docs, _model(docs, labels)).where(F.col("__quality") >= THRESHOLD).select(*docs.columns)
