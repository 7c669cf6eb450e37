"""Exact Jaccard join of documents on word shingles, with set-relation skipping.

Documents with equal shingle sets are one node. The shingles of a node are ordered from
rare to frequent, and similar nodes share one of their first ones (the prefix). Index
lists map such shingles to nodes with their place in the order. Two relations between
sets keep the lists from being paired up in full:

* places: what stands before a common shingle isn't in common, so the place of an entry
  limits the sizes of the nodes that it can still be similar to. Lists are cut into blocks
  by size and place, and an entry meets only blocks within its limits;
* answers: in each list, the node with the fewest shingles of its own leads. Every node is first
  compared with the leader it meets most often. Nodes similar to the same leader are
  connected through it and need no comparison among themselves, and for other pairs the
  shingles in common with a shared leader bound those in common with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.components import connected_components
from panelrisk.llm.store import read, stored
from panelrisk.llm.words import hashes, utf8, windows

TABLE_BITS = 20
BLOCKS = 64
NODE_BITS = 24
SIZE_STEPS = 16  # blocks of an index list for sizes that differ by a factor of e


def shingles(raw: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; fewer words are one shingle, none has none."""
    codes = hashes(raw.lower().split())
    return np.unique(windows(codes, tuple(range(min(width, len(codes)))))) if len(codes) else codes


def node_of(items: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a shingle set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(items.tobytes())).astype(np.int64))


def frequency_table(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents have a shingle, by the first ``TABLE_BITS`` bits of its hash.

    All documents count. The table has the same size for any corpus: frequent shingles
    stand out from the sums of rare ones, which is all that a good order needs.
    """
    size = (1 << TABLE_BITS) // BLOCKS

    def rows(part: int, table: np.ndarray) -> pa.RecordBatch:
        packed = [zstandard.compress(t.tobytes(), 1) for t in table.reshape(BLOCKS, size)]
        return pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "part": pa.array([part] * BLOCKS, pa.int32()), "counts": pa.array(packed, pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in batches:
            found = [shingles(raw, width) >> np.uint64(64 - TABLE_BITS) for raw in utf8(batch.column(0))]
            table += np.bincount(np.concatenate([*found, np.empty(0, np.uint64)]).astype(np.int64), minlength=1 << TABLE_BITS)
        if table.any():
            yield rows(TaskContext.get().partitionId() % 256, table)

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zstandard.decompress(c), np.int64) for c in group["counts"].to_pylist())
        return pa.table({"block": group["block"][:1], "part": group["part"][:1], "counts": pa.array([zstandard.compress(total.tobytes(), 1)], pa.binary())})

    schema = "block int, part int, counts binary"
    sums = docs.select("text").mapInArrow(count, schema)
    for keys in (["block", "part"], ["block"]):
        sums = sums.groupBy(*keys).applyInArrow(add, schema)
    table = np.zeros((BLOCKS, size), np.int64)
    for row in sums.collect():
        table[row["block"]] = np.frombuffer(zstandard.decompress(row["counts"]), np.int64)
    return table.ravel()


def prefixes(docs: DataFrame, table: np.ndarray, width: int, percent: int) -> DataFrame:
    """Every row's ``node``, number of shingles ``n``, rarest shingles ``prefix`` and the frequency of their ``last``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, firsts, lasts = [], [], [], []
            for raw in utf8(batch.column(1)):
                items = shingles(raw, width)
                n = len(items)
                counts = shared.value[items >> np.uint64(64 - TABLE_BITS)]
                order = np.argsort(counts, kind="stable")[:n + percent * n // -100 + 1 if n else 0]
                lasts.append(int(counts[order[-1]]) if n else 0)
                nodes.append(node_of(items) if n else None)
                sizes.append(n)
                firsts.append(items[order].view(np.int64))
            offsets = np.cumsum([0, *map(len, firsts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*firsts, np.empty(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), lists, pa.array(lasts, pa.int64())],
                                             names=["doc_id", "node", "n", "prefix", "last"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, node long, n int, prefix array<long>, last long")


def whole_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node`` and all its ``items`` for the given nodes, from one document each.

    A table of ``2 ** NODE_BITS`` bits holds back most other sets; some of them may be left.
    """
    word = F.shiftrightunsigned("node", 64 - NODE_BITS + 5)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(node, {64 - NODE_BITS}) & 31 as int))")
    found = nodes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (NODE_BITS - 5), np.uint32)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            kept, sets = [], []
            for raw in utf8(batch.column(0)):
                items = shingles(raw, width)
                node = node_of(items)
                place = (node & (1 << 64) - 1) >> 64 - NODE_BITS
                if int(shared.value[place >> 5]) >> (place & 31) & 1 and node not in seen:
                    seen.add(node)
                    kept.append(node)
                    sets.append(items.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["node", "items"])

    return docs.select("text").mapInArrow(find, "node long, items array<long>").groupBy("node").agg(F.first("items").alias("items"))


def _enough(common: Column, n: Column, m: Column, percent: int) -> Column:
    """``common`` shingles make sets of ``n`` and ``m`` similar."""
    return 100 * common >= percent * (n + m - common)


def _possible(a: str, b: str, percent: int) -> Column:
    """A common shingle may be the first one of a similar pair.

    What stands before it isn't in common. Nor are the shingles that a node alone has in its
    prefix, if that prefix ends among more frequent shingles in the other node.
    """
    n, m, i, j, own_n, own_m, last_n, last_m = (F.col(side + c) for c in ("n", "pos", "own", "last") for side in (a, b))
    others = F.when(last_n < last_m, n - own_n).when(last_n > last_m, m - own_m).otherwise(F.greatest(n - own_n, m - own_m))
    return _enough(F.least(n - i, m - j, others), n, m, percent)


def _sizes(percent: int) -> tuple[Column, Column]:
    """The least and greatest size that a node may have to be similar to ``n`` through the entry at ``pos``."""
    return F.ceil(F.col("n") * percent / 100), F.floor((F.col("n") - F.col("pos")) * (100 + percent) / percent) - F.col("n")


def _size_step(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) * SIZE_STEPS)


def list_block(percent: int) -> Column:
    """The block of an entry in its list: its size step, twice, and one more if it is late.

    A late entry stands too far back to be similar to a node of its own size or above.
    """
    return 2 * _size_step(F.col("n")) + (_sizes(percent)[1] < F.col("n")).cast("int")


def blocks_to_meet(percent: int) -> Column:
    """The blocks that may hold a node similar to an entry's: early entries of any size within
    its limits, and late ones of its own size or above."""
    least, most = _sizes(percent)
    early = F.transform(F.sequence(_size_step(least), _size_step(most)), lambda step: 2 * step)
    late = F.transform(F.sequence(_size_step(F.col("n")), _size_step(most)), lambda step: 2 * step + 1)
    return F.when(most >= F.col("n"), F.concat(early, late)).when(most >= least, early)


def _compared(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Add ``common``, the number of shingles that nodes ``a`` and ``b`` share."""
    sets = whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("node")), width)
    first = sets.select(F.col("node").alias("a"), F.col("items").alias("a_items"))
    second = sets.select(F.col("node").alias("b"), F.col("items").alias("b_items"))
    return pairs.join(first, "a").join(second, "b").withColumn("common", F.size(F.array_intersect("a_items", "b_items"))).drop("a_items", "b_items")


def links(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of nodes ``a`` and ``b`` that connect all similar nodes; not every similar pair is listed."""
    postings = nodes.select("node", "n", "last", F.posexplode("prefix").alias("pos", "item"))
    shared = postings.groupBy("item").agg(F.count("*").alias("size")).filter("size > 1").select("item")
    listed = stored(postings.join(shared, "item"), "index-lists")
    own = listed.groupBy("node").agg((F.first("n") - F.ceil(F.first("n") * percent / 100) + 1 - F.count("*")).alias("own"))
    entries = stored(listed.join(own, "node"), "index-entries")

    lead = entries.groupBy("item").agg(F.min(F.struct("own", "node", "n", "pos", "last")).alias("lead")).select(
        "item", F.col("lead.node").alias("lead"), F.col("lead.n").alias("lead_n"), F.col("lead.pos").alias("lead_pos"), F.col("lead.own").alias("lead_own"), F.col("lead.last").alias("lead_last"))
    met = (entries.join(lead, "item").filter("node <> lead").filter(_possible("", "lead_", percent))
           .groupBy("node", "n", "lead", "lead_n").agg(F.count("*").alias("times")))
    chosen = stored(met.groupBy("node", "n").agg(F.max(F.struct("times", "lead", "lead_n")).alias("best")).select(
        F.col("node").alias("a"), "n", F.col("best.lead").alias("b"), F.col("best.lead_n").alias("lead_n")), "leaders")
    answers = stored(_compared(chosen, docs, width).withColumn("linked", _enough(F.col("common"), F.col("n"), F.col("lead_n"), percent)), "answers")

    group = F.when(F.coalesce("linked", F.lit(False)), F.col("led_by")).otherwise(F.col("node"))
    known = entries.join(answers.select(F.col("a").alias("node"), F.col("b").alias("led_by"), "common", "linked"), "node", "left").withColumn("group", group)
    largest = (known.groupBy("item", "group").agg(F.count("*").alias("size")).groupBy("item")
               .agg(F.max(F.struct("size", "group")).alias("most"), F.count("*").alias("groups")).filter("groups > 1"))
    mixed = stored(known.join(largest.select("item", F.col("most.group").alias("largest")), "item"), "mixed-lists")
    left = mixed.filter("group <> largest").select("item", F.explode(blocks_to_meet(percent)).alias("block"), *(F.col(c).alias(f"x_{c}") for c in mixed.columns if c != "item"))
    right = mixed.select("item", list_block(percent).alias("block"), *(F.col(c).alias(f"y_{c}") for c in mixed.columns if c != "item"))
    bound = F.least(F.col("x_common") + F.col("y_n") - F.col("y_common"), F.col("y_common") + F.col("x_n") - F.col("x_common"))
    near = F.coalesce(F.col("x_led_by") != F.col("y_led_by"), F.lit(True)) | _enough(bound, F.col("x_n"), F.col("y_n"), percent)
    once = (F.col("y_group") == F.col("y_largest")) | (F.col("x_node") < F.col("y_node"))
    pairs = stored(left.join(right, ["item", "block"]).filter("x_group <> y_group").filter(once)
             .filter(_possible("x_", "y_", percent) & near)
             .select(F.col("x_node").alias("a"), F.col("x_n").alias("n"), F.col("y_node").alias("b"), F.col("y_n").alias("m")).distinct(), "pairs")
    rest = _compared(pairs, docs, width).filter(_enough(F.col("common"), F.col("n"), F.col("m"), percent))
    return answers.filter("linked").select("a", "b").union(rest.select("a", "b"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Documents are linked when their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent`` per cent; a component's id is the smallest ``doc_id`` in it. Rows
    without words are linked with nothing; rows without an id take the id of their component,
    which is null if none of its rows has one. Sets are told apart by 64-bit hashes.
    """
    rows = stored(prefixes(docs, frequency_table(docs, width), width, percent), "prefixes")
    nodes = rows.filter("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.first("last").alias("last"))
    labels = connected_components(links(docs, nodes, width, percent))
    grouped = rows.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_node = grouped.join(smallest, "component").select("node", "component_id")
    return rows.select("doc_id", "n", "node").join(by_node, "node", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles have a similarity of 0.85 or more."""
    return similar_documents(read(spark, folder, "documents"), width=4, percent=85)


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id.

    Repeated rows of that id all stay, as do documents without an id in groups without one.
    """
    found = similar_documents(docs).select("doc_id", "component_id")
    copies = found.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["copy"]), "left_anti")
