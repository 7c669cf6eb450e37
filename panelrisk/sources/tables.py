"""Reading the input tables and writing stage tables.

Input tables are Parquet datasets named ``<folder>/<name>.parquet``. Stage
tables (the panel, the featured table, the bundle) are written as Parquet,
optionally partitioned, under a work folder on shared storage: the session's
``spark.checkpoint.dir`` unless the caller names one.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHEET_CELLS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

EXPORT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("expected_exchange", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

FINANCE_TICKERS_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("sector", T.StringType()),
])

SCHEMAS = {
    "sheet_cells": SHEET_CELLS_SCHEMA,
    "export_files": EXPORT_FILES_SCHEMA,
    "finance_tickers": FINANCE_TICKERS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference job)."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a headered stage table, or None when it does not exist."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # missing path surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a dataset or report; Parquet by default, CSV (with header) or JSON by name."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        w.parquet(path)
    return path


def work_dir(spark: SparkSession) -> str:
    """Shared work folder: the session's checkpoint directory.

    When the session names none and runs in local mode, a fresh folder is taken
    and registered as the checkpoint directory; on a cluster a missing setting
    is an error, because a machine-local folder would not be shared.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stage tables")
    folder = tempfile.mkdtemp(prefix="panelrisk-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_fingerprint(spark: SparkSession, folder: str, names: list[str]) -> str:
    """Fingerprint of input tables by path, size and modification time of their files,
    in whatever store the folder is."""
    parts = []
    for name in names:
        jpath, fs = _file_system(spark, table_path(folder, name))
        if fs.exists(jpath):
            found = fs.listFiles(jpath, True)
            while found.hasNext():
                f = found.next()
                parts.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        else:
            parts.append((str(jpath), -1, -1))
    return hashlib.sha1(json.dumps(sorted(parts)).encode()).hexdigest()[:16]


def stage_path(spark: SparkSession, stage: str, key: dict) -> str:
    """Folder of a stage table identified by its inputs and parameters."""
    digest = hashlib.sha1(json.dumps(key, sort_keys=True, default=str).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/stages/{stage}-{digest}"


def _exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _file_system(spark, path)
    return fs.exists(jpath)


def materialize(spark: SparkSession, df_builder, path: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write the DataFrame built by ``df_builder()`` to ``path`` once and read it back.

    Reading the written table cuts the lineage, so later stages restart from
    shared storage rather than recomputing (and survive lost executors). A
    table already written under the same inputs and parameters is reused.
    """
    if not _exists(spark, f"{path}/_SUCCESS"):
        write_table(df_builder(), path, partition_by=partition_by)
    return spark.read.parquet(path)
