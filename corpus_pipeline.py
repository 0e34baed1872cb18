"""Preparation of a training corpus from stored documents, in order: quality filtering, removal of near
duplicates and of benchmark leaks, sanitising of personal data, and mixing of sources.

Every stage takes the rows that its predecessor kept. Its result is written and read
back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.benchmark_leaks import drop_leaks
from orderflow.llm.mixture import placed_documents
from orderflow.llm.near_duplicates import drop_near_duplicates
from orderflow.llm.privacy import sanitise
from orderflow.llm.quality import keep_good
from orderflow.llm.tables import read, saved


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the stored benchmark."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and the words that give it away."""
    return sanitise(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its positions in training, by its source's share of the mix."""
    return placed_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("privacy", privacy),
    ("mixture", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
