"""From raw documents to packed training sequences, one stage after another.

Each stage reads the documents that the one before it kept, and its result is written
before the next starts, so a run that loses machines goes on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.llm import cleaning, contamination, packing, passages, similarity
from panelrisk.llm.store import read, stored
from panelrisk.llm.tokens import default_vocabulary


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove bad lines, and documents that are mostly bad."""
    return cleaning.keep_clean(docs)


def line_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that another document has too."""
    return passages.with_own_passages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity.one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold benchmark passages."""
    return contamination.without_leaks(docs, read(spark, folder, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack(docs, default_vocabulary())


STAGES = [
    ("quality", quality),
    ("line_duplicates", line_duplicates),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
