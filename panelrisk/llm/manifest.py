"""A Merkle tree over the rows of a table, with a witness for every row.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a last tree.
Every node hashes up to ``FAN`` nodes of the level below. A row's witness holds, level by
level, the other nodes of its run, so that anyone who has the root can check the row alone.

Witnesses grow while rows are appended: a run that closes hands each of its open subtrees
the digests of the others. Blocks of ``FAN ** BLOCK_LEVELS`` consecutive leaves are appended
in separate tasks. Their roots are appended in turn, in blocks again, until one is left,
and the witnesses of the roots extend those of the rows below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrisk.llm.store import stored
from panelrisk.operators.joins import checked_broadcast

FAN = 8
BLOCK_LEVELS = 4
"""Levels that one task builds over a block of at most ``FAN ** BLOCK_LEVELS`` leaves."""
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 64
WITNESS = "array<struct<place: int, others: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns: ``-`` for a null, else the length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Appender:
    """A tree that takes leaves one by one and keeps the witness of each."""

    def __init__(self) -> None:
        self.witnesses: list[list[dict]] = []
        self.open: list[list[tuple[str, int]]] = [[]]  # by level: digest and first leaf of each node in the open run

    def append(self, digest: str) -> None:
        self.open[0].append((digest, len(self.witnesses)))
        self.witnesses.append([])
        level = 0
        while len(self.open[level]) == FAN:
            self.close_run(level, len(self.witnesses))
            level += 1

    def close_run(self, level: int, end: int) -> None:
        """Make the parent of the open run, whose leaves stop before ``end``, and extend the
        witness of every leaf below with the run's other nodes."""
        run = self.open[level]
        digests, firsts = zip(*run, strict=True)
        for place, (first, last) in enumerate(zip(firsts, (*firsts[1:], end), strict=True)):
            step = {"place": place, "others": "".join(digests[:place] + digests[place + 1:])}
            for witness in self.witnesses[first:last]:
                witness.append(step)
        self.open[level] = []
        if level + 1 == len(self.open):
            self.open.append([])
        self.open[level + 1].append((sha256("".join(digests).encode()).hexdigest(), firsts[0]))

    def root(self, levels: int | None) -> str:
        """Close what is open: up to the given level, or until one node is left."""
        level = 0
        while level < levels if levels else sum(map(len, self.open)) > 1:
            if self.open[level]:
                self.close_run(level, len(self.witnesses))
            level += 1
        return next(run for run in self.open if run)[0][0]


def grown(digests: list[str], total: int, levels: int) -> tuple[str, list[list[dict]]]:
    """Root and witnesses of one block of a tree that has ``total`` leaves; all blocks of a
    tree with several have the same height."""
    tree = Appender()
    for digest in digests:
        tree.append(digest)
    return tree.root(levels if total > FAN**levels else None), tree.witnesses


def placed(leaves: DataFrame) -> DataFrame:
    """Number the rows of each ``tree`` from 0, by ``doc_id``, then by digest; add its ``total``.

    The rows are sorted over all tasks, and each task's rows are numbered on from those
    before it, so no tree has to fit in one task.
    """
    order = ["tree", "doc_id", "digest"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    task = F.shiftright("at", 33).alias("task")  # the upper bits number the tasks
    tree = Window.partitionBy("tree")
    counts = rows.groupBy("tree", task).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    starts = counts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return rows.withColumn("task", task).join(checked_broadcast(starts), ["tree", "task"]).withColumn(
        "place", F.col("at") + F.col("shift")).drop("task", "at", "shift")


def blocks(nodes: DataFrame, carried: list[str], levels: int) -> DataFrame:
    """Consecutive nodes of each tree as one row, ``FAN ** levels`` at most."""
    return nodes.groupBy("tree", F.floor(F.col("place") / FAN**levels).alias("block")).agg(
        F.first("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "digest", *carried))).alias("nodes"))


def roots(block_rows: DataFrame, levels: int) -> DataFrame:
    """Each block's root, as a leaf to append to the tree of blocks."""
    def root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grown(digests.as_py(), total.as_py(), levels)[0] for digests, total in zip(batch.column(3), batch.column(2), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.string())], names=["tree", "place", "total", "digest"])

    return block_rows.select("tree", "block", "total", "nodes.digest").mapInArrow(root, "tree string, place long, total long, digest string").withColumn(
        "total", F.ceil(F.col("total") / FAN**levels))


def witnessed(block_rows: DataFrame, levels: int) -> DataFrame:
    """The nodes of the blocks with their witnesses, each extended by that of its block's root (``above``)."""
    node = block_rows.schema["nodes"].dataType.elementType.simpleString()
    steps = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.string())]))

    def witness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, total, nodes, above in zip(*batch.columns, strict=True):
                digests, last = nodes.values.field("digest").to_pylist(), above.as_py() or []
                found = [own + last for own in grown(digests, total.as_py(), levels)[1]]
                yield pa.RecordBatch.from_arrays([pa.array([tree.as_py()] * len(found), pa.string()), nodes.values, pa.array(found, steps)],
                                                 names=["tree", "node", "witness"])

    return block_rows.select("tree", "total", "nodes", "above").mapInArrow(
        witness, f"tree string, node {node}, witness {WITNESS}").select("tree", "node.*", "witness")


def trees(nodes: DataFrame, carried: list[str], levels: int) -> tuple[DataFrame, DataFrame]:
    """The nodes with their witnesses up to their tree's root, and the roots: ``tree, digest``.

    Each turn leaves one node for every ``FAN ** levels``, so a few turns do for any table.
    """
    lower = stored(blocks(nodes, carried, levels), "manifest-blocks")
    tops = stored(roots(lower, levels), "manifest-roots")
    if tops.filter("total > 1").isEmpty():
        return witnessed(lower.withColumn("above", F.lit(None).cast(WITNESS)), levels), tops.select("tree", "digest")
    above, found = trees(tops, [], levels)
    upper = above.select("tree", F.col("place").alias("block"), F.col("witness").alias("above"))
    return witnessed(lower.join(upper, ["tree", "block"]), levels), found


def manifest(docs: DataFrame, group: str = "lang", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row's ``leaf``, the root of its group (``subroot``), the ``root`` of all, and its ``witness``.

    Leaves ascend by ``doc_id`` within their group, rows with equal ids by digest; groups ascend
    by name, a null group first. A column ``copy_leaf`` is carried along if ``docs`` has one: the
    digest of a copy of the row that is to be checked. Nulls have a mark of their own, so a null
    and an empty text differ. Further columns are left out. No rows give no rows.
    """
    carried = ["doc_id", *(c for c in ("copy_leaf",) if c in docs.columns)]
    # a prefix keeps a null group apart from every name, and first
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), row_digest(*map(F.col, FIELDS)).alias("digest"), *carried), "manifest-rows")
    rows, subroots = trees(placed(leaves), carried, levels)
    nodes = placed(subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("doc_id")))
    upper, top = trees(nodes, ["doc_id"], levels)
    groups = upper.join(top.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("doc_id").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("witness").alias("last"))
    return rows.join(checked_broadcast(groups), "tree").select(*carried, F.col("digest").alias("leaf"), "subroot", "root", F.concat("witness", "last").alias("witness"))


def proof_digest(witness: Column) -> Column:
    """SHA-256 over a witness's digests, from the leaf's run to the root's."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: step["others"]), ""), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    def parent(digest: Column, step: Column) -> Column:
        before = step["place"] * DIGEST
        return F.sha2(F.concat(F.substring(step["others"], F.lit(1), before), digest, F.substring(step["others"], before + 1, F.lit(FAN * DIGEST))), 256)

    return F.aggregate(witness, leaf, parent)
