"""Toxic texts by logistic regression over hashed word n-grams and skip-grams.

The weights are learnt by FTRL-proximal: every coordinate has a learning rate of its own,
and the L1 term keeps weights at exactly zero until their evidence outweighs it. So the
model is a short list of weights, small enough to send to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.store import read
from panelrisk.llm.words import hashes, strings, windows

WORD = re.compile(r"\w+")
GRAMS = ((0,), (0, 1), (0, 2))
"""Offsets of the words that a feature joins: single words, neighbours, and neighbours but one."""
SLOTS = 1 << 20
TRAINING_ROWS = 20_000
EPOCHS = 3
RATE = 2.0
SMOOTHING = 1.0
L1 = 10.0
CUT = 0.5


def features(text: str) -> np.ndarray:
    """The distinct feature slots of a whole text, ascending."""
    words = [w.encode() for w in WORD.findall(text.lower())]
    codes = hashes(words)
    found = [windows(codes, offsets) + np.uint64(kind) for kind, offsets in enumerate(GRAMS)]
    return np.unique((np.concatenate(found) % np.uint64(SLOTS)).astype(np.int32))


@dataclass
class SparseModel:
    """The slots whose weight isn't zero, ascending, their weights, and the base log-odds."""

    slots: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    base: float = 0.0

    def dense(self) -> np.ndarray:
        out = np.zeros(SLOTS)
        out[self.slots] = self.weights
        return out


def probability(total: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> SparseModel:
    """Learn from the feature slots of each row and its 0/1 label; without both labels no feature counts."""
    positives = float(np.sum(labels))
    base = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - L1, 0) * -np.sign(z[at])
        return pull * RATE / (SMOOTHING + np.sqrt(n[at]))

    if 0 < positives < len(labels):
        for epoch in range(epochs):
            for i in np.random.default_rng(epoch).permutation(len(labels)):
                at = rows[i]
                w = weights(at)
                g = probability(base + w.sum()) - labels[i]
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / RATE * w
                n[at] += g * g
    slots = np.flatnonzero(np.abs(z) > L1).astype(np.int32)
    return SparseModel(slots, weights(slots), base)


def held_out() -> Column:
    """Every fifth document by the checksum of its id is never learnt from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature slots and labels of at most ``most_rows`` labelled documents, picked by a hash of their id.

    Only slot numbers reach the driver, four bytes for each distinct feature of a document.
    """
    known = labels.filter("toxic IN (0, 1)").filter(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = known.orderBy(F.xxhash64("doc_id", F.lit("toxicity")), "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "toxic", "text")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text).tobytes() for text in strings(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1).cast(pa.int32()), pa.array(found, pa.binary())],
                                             names=["doc_id", "toxic", "slots"])

    table = rows.mapInArrow(slots, "doc_id long, toxic int, slots binary").toPandas().sort_values(["doc_id", "slots"])
    return [np.frombuffer(s, np.int32) for s in table["slots"]], table["toxic"].to_numpy(float)


def score_toxicity(docs: DataFrame, model: SparseModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row.

    A null text is scored as an empty one, which has the base score. Repeated rows are
    each scored; further columns are left out. Only the weights that aren't zero are sent
    to the tasks, ``SLOTS`` at most.
    """
    rows = docs.select("doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for batch in batches:
            total = np.fromiter((weights[features(text)].sum() for text in strings(batch.column(1))), float, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probability(model.base + total))], names=["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn toxicity from the labelled documents and score all of them."""
    docs = read(spark, folder, "documents")
    model = fit(*training_rows(docs, read(spark, folder, "labels")))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
