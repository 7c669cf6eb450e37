"""Batch upserts of arriving exports into a stored panel.

The store keeps, for every ticker, exchange, year and indicator, the cell that the panel takes,
with its place in the order of choice. It is partitioned into slots by year and a hash of the
ticker. A batch merges its own cells into the slots that it touches and writes these anew; all
others stay as they are. A log names the files of each committed batch and the newest version
of each slot.

The merge keeps the first cell by that order, so batches give the same panel in any order and
any number of times: a fact from a later upload wins, and a blank never erases a value (blanks
are not facts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.sources import tables
from panelrisk.streaming import facts as facts_mod

SLOTS_PER_YEAR = 16
KEY = ["ticker", "exchange", "year", "indicator"]
CELL = ["value", "recency", "col_idx", "row_idx"]


class PanelStore:
    """The panel of received exports under ``root`` (shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        return tables.read_optional(self.spark, f"{self.root}/log")

    def next_batch_id(self) -> int:
        log = self._log()
        if log is None:
            return 0
        last = log.agg(F.max("batch_id")).first()[0]
        return 0 if last is None else int(last) + 1

    def versions(self) -> dict[str, int]:
        """The batch that wrote each slot last; slots are years times ``SLOTS_PER_YEAR`` at most."""
        log = self._log()
        if log is None:
            return {}
        return {r.slot: r.batch_id for r in log.where("slot IS NOT NULL").groupBy("slot").agg(F.max("batch_id").alias("batch_id")).collect()}

    def _read(self, versions: dict[str, int]) -> DataFrame | None:
        paths = [f"{self.root}/cells/batch_id={batch}/slot={slot}" for slot, batch in versions.items()]
        return self.spark.read.parquet(*paths).select(*KEY, *CELL) if paths else None

    def apply_batch(self, cells: DataFrame, export_files: DataFrame) -> int | None:
        """Upsert one batch (the cells and register rows of its files).

        Returns the committed batch id, or None when every file was already
        committed. The log entry is written last, so a stop before it leaves
        an uncommitted folder that the next run overwrites.
        """
        ids = export_files.select(F.col("file_id").cast("bigint").alias("file_id")).distinct()
        log, bid = self._log(), self.next_batch_id()
        new = ids if log is None else ids.join(log.select("file_id"), "file_id", "left_anti")
        # stored first, so that the steps below read one fixed list instead of a changing log
        new = self.spark.read.parquet(tables.write_table(new, f"{self.root}/pending/batch_id={bid}"))
        if new.isEmpty():
            return None
        facts = facts_mod.file_facts(cells.join(new, "file_id", "left_semi"), export_files.join(new, "file_id", "left_semi"))
        slot = F.concat_ws("-", "year", F.pmod(F.xxhash64("ticker"), F.lit(SLOTS_PER_YEAR)))
        facts = self.spark.read.parquet(tables.write_table(facts.withColumn("slot", slot), f"{self.root}/facts/batch_id={bid}"))
        touched = [r.slot for r in facts.select("slot").distinct().collect()]
        known = self._read({s: b for s, b in self.versions().items() if s in touched})
        both = facts.select(*KEY, *CELL) if known is None else facts.select(*KEY, *CELL).unionByName(known)
        best = both.groupBy(*KEY).agg(F.min_by(F.struct(*CELL), F.struct("recency", "col_idx", "row_idx")).alias("cell"))
        tables.write_table(best.select(*KEY, "cell.*", slot.alias("slot")).repartition("slot"), f"{self.root}/cells/batch_id={bid}", partition_by=["slot"])
        entry = new.select("file_id", F.lit(None).cast("string").alias("slot")).unionByName(
            self.spark.createDataFrame([(None, s) for s in touched], "file_id long, slot string"))
        tables.write_table(entry, f"{self.root}/log/batch_id={bid}")
        return bid

    def panel(self) -> DataFrame:
        """The core panel over all committed batches."""
        found = self._read(self.versions())
        if found is None:
            raise ValueError("no batch has been committed")
        return facts_mod.panel_from_facts(found)


def arrival_years(export_files: DataFrame) -> list[int | None]:
    """Upload years in arrival order, unknown upload times last (one entry per year)."""
    rows = (export_files.select(F.year("uploaded_at").alias("y")).distinct()
            .orderBy(F.col("y").asc_nulls_last()).collect())
    return [None if r.y is None else int(r.y) for r in rows]


def arrival_batch(export_files: DataFrame, year: int | None) -> DataFrame:
    """Register rows of the exports uploaded in ``year`` (None: no upload time)."""
    return export_files.where(F.year("uploaded_at").eqNullSafe(F.lit(year).cast("int")))
