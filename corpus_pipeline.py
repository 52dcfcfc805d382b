"""Cleaning a document collection for training, stage by stage.

Each stage gets the documents its predecessor kept, and all but the last return
them with their own columns. ``run`` writes each stage's result as Parquet into
the shared work folder and goes on from there, so a lost executor costs at most
the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textbayes.llm import decontamination, language, mixing, quality, similarity
from textbayes.llm.text import table
from textbayes.session import cut_lineage

# Near copies share this percentage of their runs of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    return language.in_known_language(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.good_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity.one_of_each(docs, COPY_WORDS, COPY_PERCENT)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return decontamination.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
