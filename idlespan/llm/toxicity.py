"""Toxicity scores from confirmed toxic texts and unlabelled text alone.

Few texts are confirmed toxic and none is confirmed clean, so a classifier that took unlabelled
text for clean would learn to miss toxic texts nobody marked. Non-negative positive-unlabelled
learning corrects for the share of toxic texts (the prior) among the unlabelled ones: the risk of
calling clean texts toxic is that of unlabelled texts, less the prior times that of toxic ones, and
may not fall below zero.

A text's features are its words and their first four and five letters, which stand for inflected
forms. The classifier keeps the features that toxic texts have clearly more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlespan.llm.common import WORD, Scratch, flat_lists

#: Most toxic and most unlabelled texts that a classifier is fitted on.
TOXIC_TEXTS = 4_000
UNLABELLED_TEXTS = 8_000
#: Most features of a classifier, and how many standard errors more frequent they are in toxic texts.
FEATURES = 4_096
CLEARLY = 4.0
THRESHOLD = 0.3


@dataclass(frozen=True)
class LinearModel:
    """Weights of features, by ascending feature hash."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Score in (0, 1) of each row of distinct features."""
        total = np.zeros(len(starts) - 1)
        if len(self.features) and len(values):
            seen = np.zeros(1 << 16, bool)
            seen[self.features & 0xFFFF] = True
            maybe = np.flatnonzero(seen[values & 0xFFFF])
            at = np.minimum(np.searchsorted(self.features, values[maybe]), len(self.features) - 1)
            hit = self.features[at] == values[maybe]
            rows = np.searchsorted(starts, maybe[hit], side="right") - 1
            total = np.bincount(rows, self.weights[at[hit]], len(total))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def text_features(text: Column) -> Column:
    """Hashes of the distinct words of a text and of their beginnings; none for NULL."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)))
    start = lambda n: F.transform(words, lambda w: F.xxhash64(F.lit(n), F.substring(w, 1, n)))
    return F.array_distinct(F.concat(F.transform(words, lambda w: F.xxhash64(w)), start(4), start(5)))


def non_negative_risk(z: np.ndarray, toxic: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """The corrected risk of scores ``z`` under the sigmoid loss, and the direction to change them in.

    Where the estimated risk on clean texts is negative, that part alone is raised back.
    """
    wrong = 1 / (1 + np.exp(np.clip(z, -30, 30)))  # loss if the text is toxic; 1 - wrong if it is clean
    slope = wrong * (1 - wrong)
    p, u = toxic / toxic.sum(), ~toxic / (~toxic).sum()
    clean = u @ (1 - wrong) - prior * (p @ (1 - wrong))
    clean_slope = (u - prior * p) * slope
    if clean < 0:
        return prior * (p @ wrong), -clean_slope
    return prior * (p @ wrong) + clean, clean_slope - prior * p * slope


def fit(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, n_features: int, prior: float,
        steps: int = 600, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier over sparse 0/1 features, by gradient steps (Adam).

    The features are signs of toxic text, so weights stay at 0 or above: a long text can't outweigh one.
    """
    w = np.zeros(n_features + 1)
    w[-1] = -1.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[columns], len(toxic)) + w[-1]
        _, slope = non_negative_risk(z, toxic, prior)
        grad = np.append(np.bincount(columns, slope[rows], n_features), slope.sum()) + decay * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad ** 2
        w -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        np.maximum(w[:-1], 0, out=w[:-1])
    return w[:-1], float(w[-1])


def train(docs: DataFrame, toxic: DataFrame, prior: float) -> LinearModel:
    """Fit a classifier on at most TOXIC_TEXTS texts named by ``toxic`` and UNLABELLED_TEXTS of all texts.

    ``toxic`` has the ``doc_id`` of confirmed toxic texts. ``docs`` holds the texts to learn from; drawn without regard to labels, they hold
    toxic ones at the rate ``prior``. Texts are picked by a hash
    of their id, the same on every run. Without toxic texts every score is the prior.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    order = F.xxhash64("doc_id")
    marked = toxic.select("doc_id").distinct().orderBy(order).limit(TOXIC_TEXTS).withColumn("toxic", F.lit(True))
    # Another hash, so that the two samples are drawn independently; a text may be in both.
    unlabelled = docs.select("doc_id").orderBy(F.xxhash64(F.lit(1), "doc_id")).limit(UNLABELLED_TEXTS).withColumn("toxic", F.lit(False))
    picked = scratch.save(marked.unionByName(unlabelled), "picked")  # at most 12,000 ids
    sample = scratch.save(
        docs.join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", text_features(F.col("text")).alias("features")), "sample")
    n = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not n.get(True) or not n.get(False):
        share = prior if n.get(False) else 1 - 1e-9
        return LinearModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))))
    p, u = F.col("p") / n[True], F.col("u") / n[False]
    both = (F.col("p") + F.col("u") + 1) / (n[True] + n[False] + 1)
    above = (p - u) / F.sqrt(both * (1 / n[True] + 1 / n[False]))
    chosen = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count_if("toxic").alias("p"), F.count_if(~F.col("toxic")).alias("u"))
              .withColumn("above", above).where(F.col("above") > CLEARLY)
              .orderBy(F.desc("above"), "feature").limit(FEATURES).select("feature"))
    features = np.sort(np.array([r[0] for r in chosen.collect()], np.int64))
    wanted = F.array_intersect("features", F.lit(features.tolist()).cast("array<bigint>"))
    table = sample.select("toxic", wanted.alias("features")).orderBy("doc_id").toArrow()
    scratch.remove("picked", "sample")
    column = table["features"].combine_chunks()
    values, starts = flat_lists(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    flags = table["toxic"].to_numpy().astype(bool)
    weights, bias = fit(rows, np.searchsorted(features, values), flags, len(features), prior)
    return LinearModel(features, weights, bias)


def score(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``doc_id`` and ``score`` in (0, 1) of every text; texts without words get the model's base score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.scores(*flat_lists(batch["features"]))
            yield pa.record_batch([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    features = docs.select(F.col("doc_id").cast("long"), text_features(F.col("text")).alias("features"))
    return features.mapInArrow(run, "doc_id bigint, score double")


def fold(doc_id: str, folds: int) -> Column:
    """CRC-32 of a key's decimal text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learnt from three of four folds of ids.

    ``labels.toxic`` = 1 confirms a text as toxic; the prior is the share of such rows among the labelled ones of these
    folds. Returns ``doc_id``, ``held_out`` (in the fold not learnt from), ``score``, ``predicted`` (1 from a score of 0.3).
    """
    learn = fold("doc_id", 4) != 2
    known = labels.where(learn & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    model = train(docs.where(learn).select("doc_id", "text"), known.where("toxic = 1"), prior)
    return score(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
