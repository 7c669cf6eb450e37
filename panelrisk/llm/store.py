"""Intermediate tables on the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.sources.tables import table_path, work_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def fresh_path(spark: SparkSession, label: str) -> str:
    """A path of its own for this run under the session's shared work folder."""
    return f"{work_dir(spark)}/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: work that reads the result restarts from the written
    files when an executor is lost, and expensive columns are computed once.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and path of a URI that Spark reads, for code that runs inside tasks."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def others_aside(docs: DataFrame, used: tuple[str, ...] = ("doc_id", "text", "n_chars")) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but the used ones under names of their own, so that a stage's
    working columns can't clash with them, and the columns that name them back."""
    names = {c: c if c in used else f"other_column_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]
