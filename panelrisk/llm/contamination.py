"""Benchmark passages in documents, found by spaced seeds.

A seed is the hash of some words of a window at fixed places; the words between them may
differ. Seeds of documents and of benchmark items are joined, and the words around each
hit are compared place by place, so that a passage is found in spite of substitutions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.store import others_aside, read, stored
from panelrisk.llm.words import hashes, mixed, utf8
from panelrisk.operators.joins import checked_broadcast

MASKS = ((0, 1, 2, 3, 4, 5, 6, 7), (0, 1, 3, 4, 6, 8, 9, 11), (0, 2, 3, 5, 7, 8, 10, 11))
SPAN = 12
SHORTEST = 3
"""Items of fewer words are left out; those under ``SPAN`` words are found as exact copies."""
FEWEST_WORDS = 12  # in an overlap that counts
COVERED = 0.85  # of an item's words; an overlap with so many counts whatever its length
MISMATCH = -3  # a word that differs weighs as much as three that agree
MARGIN = 48
FILTER_BITS = 24
FACTORS = mixed(np.arange(1, SPAN + 1, dtype=np.uint64))
SEGMENTS = "row_key long, segment long, words array<long>, seeds array<struct<at:int,seed:long>>"


def seeds(words: np.ndarray, mask: tuple[int, ...], span: int = SPAN) -> np.ndarray:
    """The seed of every window of ``span`` words under a mask."""
    n = max(0, len(words) - span + 1)
    total = np.full(n, span, np.uint64)
    for at in mask:
        total += words[at:at + n] * FACTORS[at]
    return mixed(total)


def kinds(lengths: list[int]) -> list[tuple[tuple[int, ...], int]]:
    """Masks and their spans: the spaced ones, and one over all words for each of the short lengths."""
    return [(mask, SPAN) for mask in MASKS] + [(tuple(range(n)), n) for n in lengths]


def word_hashes(raw: bytes) -> np.ndarray:
    return hashes(raw.lower().split())


def overlap(document: np.ndarray, item: np.ndarray, shift: int) -> int:
    """Words that agree when word ``i`` of the item faces word ``i + shift``: in the best stretch, or
    in all if most of the item agrees; 0 if neither is enough to count."""
    start, end = max(0, shift), min(len(document), len(item) + shift)
    same = document[start:end] == item[start - shift:end - shift]
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, MISMATCH))])
    gain = total - np.minimum.accumulate(total)
    last = int(gain.argmax())
    first = int(total[:last + 1].argmin())
    best, every = int(same[first:last].sum()), int(same.sum())
    return every if every >= COVERED * len(item) else best if best >= FEWEST_WORDS else 0


def item_seeds(items: DataFrame) -> DataFrame:
    """``item_id``, its ``words`` and its ``seeds``; an item under ``SPAN`` words has one, of its whole length."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, raw in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                words = word_hashes(raw)
                own = kinds([]) if len(words) >= SPAN else kinds([len(words)] if len(words) >= SHORTEST else [])
                found = [{"at": i, "seed": s} for kind in own for i, s in enumerate(seeds(words, *kind).view(np.int64).tolist())]
                rows.append({"item_id": key, "item_words": words.view(np.int64).tolist(), "item_seeds": found})
            seed = pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())]))
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("item_id", batch.column(0).type), ("item_words", pa.list_(pa.int64())), ("item_seeds", seed)]))

    rows = items.select("item_id", "text")
    kind = rows.schema["item_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"item_id {kind}, item_words array<long>, item_seeds array<struct<at:int,seed:long>>")


def seed_filter(seeds_of_items: DataFrame) -> np.ndarray:
    """A table of ``2 ** FILTER_BITS`` bits with those of the items' seeds set; its size doesn't depend on the items."""
    bucket = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    words = (seeds_of_items.groupBy(F.shiftright(bucket, 5).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 31 as int))")).alias("bits")).toPandas())
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table


def hit_segments(docs: DataFrame, table: np.ndarray, lengths: list[int]) -> DataFrame:
    """Stretches of documents around windows whose seed may be a benchmark item's; ``lengths`` are
    those of the items under ``SPAN`` words."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value.view(np.uint8), bitorder="little").view(bool)
        schema = pa.schema([("row_key", pa.int64()), ("segment", pa.int64()), ("words", pa.list_(pa.int64())),
                            ("seeds", pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())])))])
        for batch in batches:
            rows = []
            for key, raw in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                words = word_hashes(raw)
                found = [(s := seeds(words, *kind), np.flatnonzero(bits[s >> np.uint64(64 - FILTER_BITS)])) for kind in kinds(lengths)]
                at = np.concatenate([i for _, i in found])
                if not len(at):
                    continue
                seed = np.concatenate([s[i] for s, i in found]).view(np.int64)
                order = np.argsort(at, kind="stable")
                at, seed = at[order], seed[order]
                for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > MARGIN) + 1):
                    first, last = max(0, int(at[part[0]]) - MARGIN), int(at[part[-1]]) + SPAN + MARGIN
                    rows.append({"row_key": key, "segment": first, "words": words[first:last].view(np.int64).tolist(),
                                 "seeds": [{"at": int(at[i]) - first, "seed": int(seed[i])} for i in part]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(row_key().alias("row_key"), "text").mapInArrow(find, SEGMENTS)


def row_key():
    """Tells rows apart by id and text; equal rows share it and are judged alike."""
    return F.xxhash64("doc_id", "text")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``row_key, item_id, n_words``: the longest overlap of each document with each item it holds a passage of.

    An overlap has at least ``FEWEST_WORDS`` equal words, or most words of the item. Items under
    ``SPAN`` words are found as exact copies, those under ``SHORTEST`` not at all. Null and empty
    texts have no overlap.
    """
    known = stored(item_seeds(items), "benchmark-seeds")
    by_seed = known.select("item_id", F.inline("item_seeds").alias("item_at", "seed"))
    short = known.select(F.size("item_words").alias("n")).distinct().filter(F.col("n").between(SHORTEST, SPAN - 1))
    segments = stored(hit_segments(docs, seed_filter(by_seed), sorted(r.n for r in short.collect())), "seed-hits")
    hits = segments.select("row_key", "segment", F.inline("seeds").alias("at", "seed"))
    facing = (hits.join(checked_broadcast(by_seed), "seed")
              .select("row_key", "segment", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    pairs = facing.join(segments.drop("seeds"), ["row_key", "segment"]).join(checked_broadcast(known.drop("item_seeds")), "item_id")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, item, shift = (batch.column(i) for i in (2, 3, 4))
            n = [overlap(a.values.to_numpy(), b.values.to_numpy(), s.as_py()) for a, b, s in zip(words, item, shift, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int32())], names=["row_key", "item_id", "n_words"])

    kind = items.schema["item_id"].dataType.simpleString()
    checked = pairs.select("row_key", "item_id", "words", "item_words", "shift").mapInArrow(verify, f"row_key long, item_id {kind}, n_words int")
    return checked.filter("n_words > 0").groupBy("row_key", "item_id").agg(F.max("n_words").alias("n_words"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark passages, with the items and the words in common."""
    docs = read(spark, folder, "documents")
    leaks = find_leaks(docs, read(spark, folder, "benchmark"))
    return docs.select("doc_id", row_key().alias("row_key")).join(leaks, "row_key").select("doc_id", "item_id", "n_words")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a passage of an item."""
    rows, own = others_aside(docs)
    leaks = find_leaks(rows, items).select("row_key").distinct()
    return rows.withColumn("row_key", row_key()).join(leaks, "row_key", "left_anti").select(own)
