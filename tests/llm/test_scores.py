"""Toxicity and quality scores on held-out rows of the sample tables."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from idlespan.llm.jobs import document_quality, document_toxicity
from idlespan.llm.line_quality import good_documents, marginals, quality
from idlespan.llm.toxicity import non_negative_risk, toxicity
from idlespan.sources.tables import read_table


def held_out(scored, labels, label):
    rows = scored.join(labels, "doc_id").where(F.col("held_out") & F.col(label).isNotNull()).select("predicted", label).collect()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows])


def test_toxicity_held_out(spark, sf001):
    predicted, toxic = held_out(document_toxicity(spark, sf001), read_table(spark, sf001, "labels"), "toxic")
    assert (predicted == toxic).mean() > 0.92 and predicted[toxic == 0].mean() < 0.02


def test_quality_held_out(spark, sf001):
    predicted, good = held_out(document_quality(spark, sf001), read_table(spark, sf001, "labels"), "quality")
    assert (predicted == good).mean() > 0.95 and predicted[good == 1].mean() > 0.97


def test_odd_rows_get_a_score(spark, documents, no_documents, texts):
    labels = spark.createDataFrame([(1, 1, 0), (9, 0, 1), (12, 1, None), (13, 0, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    for scored in (toxicity(documents, labels), quality(documents, labels), toxicity(documents, labels.limit(0)), quality(documents, labels.limit(0))):
        rows = scored.collect()
        assert {r.doc_id for r in rows} == set(texts) and all(0 <= r.score <= 1 for r in rows)
    assert good_documents(documents, labels.limit(0)).columns == documents.columns
    assert toxicity(no_documents, labels).count() == 0 and quality(no_documents, labels).count() == 0


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(5)
    scores, follow, starts = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([0, 1, 5, 7])
    bad, _, total = marginals(scores, starts, follow)
    for chain, (a, b) in enumerate(itertools.pairwise(starts)):
        weights = {
            s: np.exp(sum((2 * y - 1) * x / 2 for x, y in zip(scores[a:b], s)) + sum(follow[p] for p in itertools.pairwise(s)))
            for s in itertools.product((0, 1), repeat=b - a)}
        assert np.isclose(total[chain], np.log(sum(weights.values())))
        for t in range(b - a):
            assert np.isclose(bad[a + t], sum(w for s, w in weights.items() if s[t]) / sum(weights.values()))


def test_risk_on_clean_texts_stays_at_zero():
    toxic = np.array([True, False])
    risk, slope = non_negative_risk(np.array([3.0, -3.0]), toxic, 0.5)
    assert risk >= 0 and slope[1] < 0  # unlabelled scores go up again once the estimate is negative
