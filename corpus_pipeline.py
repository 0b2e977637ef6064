"""From raw documents to token files: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; it works on all that the stage before it
kept. ``run`` writes each stage's result to the shared folder and hands on what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idlespan.llm.common import Scratch
from idlespan.llm.decontamination import clean_documents
from idlespan.llm.jaccard_join import distinct_documents
from idlespan.llm.line_quality import good_documents
from idlespan.llm.mixing import mixed_documents
from idlespan.llm.token_files import tokenized_documents
from idlespan.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return distinct_documents(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write token files to ``target``, a new folder, and describe each document in them."""
    return tokenized_documents(docs, path=target)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    The token files, the pipeline's product, are written to ``target``, which must not exist yet (by default, to a new folder in the shared one).
    Returns a row for each document in them.
    """
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        more = {"target": target} if stage is write_tokens else {}
        docs = scratch.save(stage(spark, docs, sf_dir, **more), f"stage-{number}")
        if number:
            scratch.remove(f"stage-{number - 1}")
    return docs
