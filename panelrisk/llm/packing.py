"""Packing of documents into training sequences by minimum bin slack.

Which documents share a sequence depends on their lengths alone, and there are at most
as many lengths as a sequence has tokens. So the plan is made from the number of pieces
of each length: per sequence, a subset-sum search over bitsets finds the fullest feasible
combination of available lengths; it is taken as often as the counts allow and removed.
Spark numbers the pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk.llm.store import read, stored
from panelrisk.llm.tokens import default_vocabulary, encoder
from panelrisk.llm.words import strings

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES = "piece int, start long, length long, ids_crc32 long, task int, nth long"
RANK_BITS = 44


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The available lengths whose sum comes closest to ``room`` from below; the largest is always among them."""
    lengths = sorted(counts, reverse=True)
    chosen = [lengths[0]]
    room -= lengths[0]
    reach, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        left, copies = min(counts[length] - (length == chosen[0]), room // length), 1
        while left > 0 and not reach >> room & 1:
            copies = min(copies, left)
            if wider := (reach << length * copies) & within & ~reach:
                steps.append((length, copies, reach))
                reach |= wider
            left -= copies
            copies *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * copies
            total -= length * copies
    return chosen


def plan(counts: dict[int, int], room: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where pieces go: those of ``length`` ranked ``rank`` to ``rank + times - 1`` start at ``offset`` of sequences ``sequence``, ..."""
    left, used, rows, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        chosen = fullest(left, room)
        taken = {x: chosen.count(x) for x in chosen}
        times, offset = min(left[x] // n for x, n in taken.items()), 0
        for length in chosen:
            rows.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        for length, n in taken.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "times", "sequence", "offset"]).sort_values(["length", "rank"])


def cut(docs: DataFrame, vocabulary: str, room: int = SEQUENCE_TOKENS, end_id: int = END_ID, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every document with the checksum of their ids, and their number among pieces of their length in the task.

    A document's ids end with ``end_id``. Only longer documents are cut: the first piece
    takes what is left over, all others are full.
    """
    rows = docs.select(key, text)
    end = end_id.to_bytes(4, "little")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(vocabulary).encode, TaskContext.get().partitionId()
        seen = np.zeros(room + 1, np.int64)
        for batch in batches:
            found, row = [], []
            for i, ids in enumerate(encode(strings(batch.column(1)))):
                ids += end
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - start) % room or room
                    found.append((piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), task, int(seen[length])))
                    row.append(i)
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), *columns],
                                             names=[key, "piece", "start", "length", "ids_crc32", "task", "nth"])

    return rows.mapInArrow(tokenise, f"`{key}` {rows.schema[key].dataType.simpleString()}, {PIECES}")


def pack(docs: DataFrame, vocabulary: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece with its ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    A null text is empty and takes one token, the end. Repeated rows are packed one by one.
    """
    pieces = stored(cut(docs, vocabulary, room), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan(counts, room)
    starts = (places["length"].to_numpy(np.int64) << RANK_BITS) | places["rank"].to_numpy(np.int64)
    first, sequence, offset = (places[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(starts, (length.to_numpy(np.int64) << RANK_BITS) | rank.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - first[at], "offset": offset[at]})

    ranked = pieces.join(before, ["task", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens."""
    return pack(read(spark, folder, "documents"), default_vocabulary())
