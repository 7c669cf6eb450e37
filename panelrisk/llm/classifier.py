"""Document quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one binned feature after another, then on the pairs
of features that explain most of what is left. Their sums are lookup tables, so a score
is a few additions per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.store import read
from panelrisk.llm.words import utf8

FEATURES = ("words", "word_bytes", "upper", "digits", "not_ascii", "stops", "cries", "symbols", "bars", "lines",
            "distinct_words", "distinct_lines")
TRAINING_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
SMOOTHING = 5.0
CUT = 0.3


def measure(raw: bytes) -> tuple[float, ...]:
    """The features of a whole text."""
    words, lines = raw.split(), raw.split(b"\n")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    of = lambda chars: float(counts[list(chars)].sum())
    letters, n, size = max(1.0, counts[65:91].sum() + counts[97:123].sum()), max(1, len(words)), max(1, len(raw))
    return (np.log1p(len(words)), sum(map(len, words)) / n, counts[65:91].sum() / letters, of(b"0123456789") / size,
            counts[128:].sum() / size, of(b".") / n, of(b"!?") / n, of(b"#*$%&<>") / n, of(b"|") / n, len(lines) / n,
            len(set(words)) / n, len(set(lines)) / len(lines))


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """One step per bin for gradients and weights summed by bin: a tree of the given depth."""
    value = np.full(len(g), g.sum() / (h.sum() + SMOOTHING))
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left_g**2 / (left_h + SMOOTHING) + (g.sum() - left_g)**2 / (h.sum() - left_h + SMOOTHING)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g.sum()**2 / (h.sum() + SMOOTHING) + 1e-9:
            value = np.concatenate([shallow_tree(g[:cut], h[:cut], depth - 1), shallow_tree(g[cut:], h[cut:], depth - 1)])
    return value


def quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best pair of cuts through two features: its gain and the step per cell."""
    def parts(x: np.ndarray) -> np.ndarray:
        total = x.cumsum(0).cumsum(1)
        low, top, left = total[:-1, :-1], total[:-1, -1:], total[-1:, :-1]
        return np.stack([low, top - low, left - low, total[-1, -1] - top - left + low])

    steps_g, steps_h = parts(g), parts(h) + SMOOTHING
    gain = (steps_g**2 / steps_h).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = steps_g[:, i, j] / steps_h[:, i, j]
    cells = np.empty(g.shape)
    cells[:i + 1, :j + 1], cells[:i + 1, j + 1:], cells[i + 1:, :j + 1], cells[i + 1:, j + 1:] = a, b, c, d
    return float(gain[i, j]), cells


@dataclass
class AdditiveModel:
    """Lookup tables by feature and by pair of features, in log-odds."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, "right") for e, c in zip(self.edges, x.T, strict=True)]) if self.edges else np.empty((0, len(x)), int)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for table, b in zip(self.tables, bins, strict=True):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i] * PAIR_BINS // BINS, bins[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS) -> AdditiveModel:
    """Boost the tables on rows of features and their 0/1 labels; without rows every score is 0.5."""
    model = AdditiveModel(float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    if not len(y):
        return model
    model.edges = [np.unique(np.quantile(np.unique(c), np.arange(1, BINS) / BINS)) for c in x.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins, total = model.bins(x), np.full(len(y), model.base)

    def step(which: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(which, y - p, cells), np.bincount(which, p * (1 - p), cells)

    for _ in range(rounds):
        for table, b in zip(model.tables, bins, strict=True):
            change = RATE * shallow_tree(*step(b, BINS))
            table += change
            total += change[b]
    coarse = bins * PAIR_BINS // BINS
    shape = (PAIR_BINS, PAIR_BINS)
    cell = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(coarse)), 2)}
    tree = lambda pair: quadrants(*(s.reshape(shape) for s in step(cell[pair], PAIR_BINS**2)))
    best = sorted(cell, key=lambda pair: -tree(pair)[0])[:PAIRS]
    model.pairs = {pair: np.zeros(shape) for pair in best}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            change = RATE * tree(pair)[1]
            table += change
            total += change.ravel()[cell[pair]]
    return model


def held_out() -> Column:
    """Every fifth document by the checksum of its id is never learnt from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_rows(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``most_rows`` labelled documents, picked by a hash of their id."""
    known = labels.filter("quality IN (0, 1)").filter(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id", F.lit("training")), "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(raw) for raw in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(found, pa.list_(pa.float64()))], names=["quality", "x"])

    table = rows.mapInArrow(features, "quality int, x array<double>").toPandas()
    x = np.array(table["x"].tolist(), float).reshape(len(table), len(FEATURES))
    return x, table["quality"].to_numpy(float)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text is scored as an empty one."""
    rows = docs.select("doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([measure(raw) for raw in utf8(batch.column(1))], float).reshape(batch.num_rows, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["doc_id", "score"])

    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learn quality from the labelled documents and score all of them."""
    docs = read(spark, folder, "documents")
    model = fit(*training_rows(docs, read(spark, folder, "labels")))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
