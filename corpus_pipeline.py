"""Corpus preparation from raw documents to token files, in stages that each write a table.

Every stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage before it
kept. All but the last return the columns of ``docs``, extra ones included, and an empty table gives an
empty one. Document ids are unique; a null text counts as empty. Such texts are scored like any other
by the classifier, are near duplicates of nothing, hold no benchmark item and no words for the mixture,
which leaves them out. Null labels, benchmark texts and sources are allowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docspark.llm.decontamination import without_contaminated
from docspark.llm.near_duplicates import without_near_duplicates
from docspark.llm.quality_classifier import accepted
from docspark.llm.source_mixing import mixed
from docspark.llm.token_files import tokenized
from docspark.session import stored
from docspark.tables import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return accepted(docs, load(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    return without_contaminated(docs, load(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its target share of words."""
    return mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Writes the documents as token files and returns their index."""
    return tokenized(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored and read by the next stage."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
