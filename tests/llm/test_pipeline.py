"""The corpus pipeline on a few documents with a known outcome for each stage."""

from __future__ import annotations

import random

import corpus_pipeline
from idlespan.llm.token_files import BLOCKS, read_documents
from tests.llm.conftest import prose


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    # Made-up junk: short lines of marks and single letters.
    junk = lambda: "\n".join("".join(rng.choice("|>#*$ a") for _ in range(9)) for _ in range(40))
    item = prose(900, 30)
    texts = {i: prose(1000 + i, 150) for i in range(300)}
    texts |= {i: junk() for i in range(300, 400)}
    texts |= {400: texts[0], 401: texts[1] + " end", 402: prose(901, 80) + item + prose(902, 80)}
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()],
                                           "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": spark.createDataFrame([(i, int(i < 300), 0) for i in range(400) if i % 5], "doc_id bigint, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id bigint, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    docs, kept = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == tables["documents"].columns
    good = set(range(300)) | {400, 401, 402}
    assert kept["quality classifier"] == good
    assert kept["near duplicates"] == good - {400, 401}
    assert kept["benchmark decontamination"] == good - {400, 401, 402}
    assert kept["source mixing"] <= kept["benchmark decontamination"]

    target = str(tmp_path / "tokens")
    described = corpus_pipeline.run(spark, str(tmp_path), target)
    assert {r.doc_id for r in described.collect()} == kept["source mixing"]
    assert read_documents(spark.read.schema(BLOCKS).parquet(target)).count() == described.count()


def test_no_documents(spark, tmp_path):
    for name, schema in (("documents", "doc_id bigint, text string, lang string, source string, n_chars bigint"),
                         ("labels", "doc_id bigint, quality int, toxic int"), ("benchmark", "item_id bigint, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
