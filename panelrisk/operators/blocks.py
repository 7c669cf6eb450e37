"""Training rows packed into NumPy blocks, held by one task or spread over the cluster.

Learners that fit many models in step ask for sums over all rows (``total``) and change the
state they keep beside the rows (``updated``). The same learner runs inside one task on a
small table, with other fits in other tasks, and over an RDD of blocks on a large one.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.sources import tables

ROWS_PER_TASK = 1_000_000
"""Rows up to which a whole fit runs in one task: about 70 MB of packed rows."""
ROWS_PER_BLOCK = 50_000
CHECKPOINT_EVERY = 40
SUMS_TO_DRIVER = 16
"""Tasks whose sums the driver adds up itself; those of more tasks are added up on the way."""


@dataclass
class Block:
    """Some rows: inputs (rows x columns), 0/1 labels, fold or year, a hash of the key, the key, and a learner's state."""

    x: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    key: np.ndarray
    ids: pd.DataFrame | None = None
    state: dict = field(default_factory=dict)

    def with_state(self, **state) -> Block:
        return replace(self, state={**self.state, **state})

    def only(self, rows: np.ndarray) -> Block:
        """Some of the rows, before a learner has begun."""
        return Block(self.x[rows], self.label[rows], self.fold[rows], self.key[rows])


@dataclass
class InOneTask:
    """All rows as a single block in this process."""

    block: Block

    def updated(self, change: Callable[[Block], Block], keep: bool = True) -> InOneTask:
        return InOneTask(change(self.block))

    def total(self, measure: Callable[[Block], np.ndarray]) -> np.ndarray:
        return measure(self.block)

    def release(self) -> None:
        """Nothing is kept elsewhere."""


class Spread:
    """Blocks of an RDD. What a learner keeps is cached until released, and checkpointed now and
    then, so that a lost executor costs a few steps. What it doesn't keep is made again for each sum."""

    def __init__(self, rdd: RDD, age: int = 0, keep: bool = True) -> None:
        self.rdd, self.age, self.kept = rdd, age, keep
        if keep:
            rdd.persist(StorageLevel.MEMORY_AND_DISK)
            if age % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
                rdd.checkpoint()

    def updated(self, change: Callable[[Block], Block], keep: bool = True) -> Spread:
        return Spread(self.rdd.map(change), self.age + keep, keep)

    def total(self, measure: Callable[[Block], np.ndarray]) -> np.ndarray:
        sums = self.rdd.map(measure)
        return sums.reduce(np.add) if sums.getNumPartitions() <= SUMS_TO_DRIVER else sums.treeReduce(np.add)

    def release(self) -> None:
        if self.kept:
            self.rdd.unpersist()


def packed(rows: DataFrame, columns: list[str], fold: str | None = None, label: str = "target", most: int = ROWS_PER_TASK) -> InOneTask | Spread:
    """The rows as blocks; as a single one if there are at most ``most``."""
    ids = [F.col(c) if c in rows.columns else F.lit(None) for c in ("ticker", "year")]
    key = F.xxhash64(F.lit(spec.SEED), *([c for c in ("ticker", "year") if c in rows.columns] or columns))
    wanted = rows.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)], F.col(label).cast("int").alias("label"),
                         (F.col(fold) if fold else F.lit(0)).cast("int").alias("fold"), key.alias("key"),
                         ids[0].cast("string").alias("ticker"), ids[1].cast("int").alias("year"))

    def block(frame: pd.DataFrame) -> Block:
        x = frame.iloc[:, :len(columns)].to_numpy(float)
        return Block(x, frame["label"].to_numpy(float), frame["fold"].to_numpy(np.int32), frame["key"].to_numpy(np.int64).view(np.uint64),
                     frame[["ticker", "year"]] if "ticker" in frame else None)

    if rows.count() <= most:
        return InOneTask(block(wanted.toPandas()))

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in gathered(frames, ROWS_PER_BLOCK):
            yield pd.DataFrame({"block": [pickle.dumps(block(part))]})

    spark = rows.sparkSession
    tables.work_dir(spark)
    made = wanted.drop("ticker", "year").mapInPandas(blocks, "block binary").repartition(spark.sparkContext.defaultParallelism)
    return Spread(made.rdd.map(lambda row: pickle.loads(row.block)))


def gathered(frames: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at least so many, but for the last."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= least:
            yield pd.concat(held, ignore_index=True)
            held = []
    if sum(map(len, held)):
        yield pd.concat(held, ignore_index=True)


def uniform(key: np.ndarray, *seeds: int | np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 that depend on the key and seeds alone, so that samples are the same however rows are dealt."""
    x = np.asarray(key, np.uint64)
    with np.errstate(over="ignore"):
        for seed in seeds:
            x = (x ^ np.asarray(seed, np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
            x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            x = x ^ (x >> np.uint64(31))
    return (x >> np.uint64(11)).astype(float) / 2.0**53
