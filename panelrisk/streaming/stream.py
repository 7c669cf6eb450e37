"""Structured Streaming ingest of sheet cells into the panel.

Cells are read as a file stream; ``foreachBatch`` stores each micro-batch's
cells under its batch id (rewriting the same folder if the batch is
replayed), partitioned by a hash of their file. Then it recomputes the facts of
the files the batch touched from their cells received so far, reading only the
partitions of these files, and stores them under the same batch id. A
file's current facts are those of the latest batch that touched it, so a file
whose cells span micro-batches, or whose header arrives late, is counted from
its full content once its header row is in. The checkpoint records progress,
so a restart neither loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.operators import ingest
from panelrisk.sources import tables
from panelrisk.streaming import facts as facts_mod

FILE_PARTS = 64
BATCHES_PER_RUN = 4
"""Micro-batches into which a run deals what has arrived. An export whose cells are scattered over all
of it is computed anew in each, so the work of a run grows with its input, not with input times batches."""


class StreamingPanel:
    def __init__(self, spark: SparkSession, root: str, export_files: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = export_files

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        part = F.pmod(F.xxhash64("file_id"), F.lit(FILE_PARTS)).cast("int").alias("part")
        tables.write_table(batch.select("*", part), f"{self.root}/cells/batch_id={batch_id}", partition_by=["part"])
        stored = self.spark.read.parquet(f"{self.root}/cells/batch_id={batch_id}")
        # the batch's file ids; they are marked current only after the facts are stored
        tables.write_table(stored.select("file_id").distinct(), f"{self.root}/batch_files/batch_id={batch_id}")
        touched = self.spark.read.parquet(f"{self.root}/batch_files/batch_id={batch_id}")
        if touched.isEmpty():
            return
        parts = [r.part for r in touched.select(part).distinct().collect()]  # FILE_PARTS at most
        cells = (self.spark.read.parquet(f"{self.root}/cells").where((F.col("batch_id") <= batch_id) & F.col("part").isin(parts))
                 .drop("batch_id", "part").join(touched, "file_id", "left_semi"))
        facts = facts_mod.file_facts(cells, self.files.join(touched, "file_id", "left_semi"), complete=False)
        tables.write_table(facts, f"{self.root}/facts/batch_id={batch_id}")
        tables.write_table(touched, f"{self.root}/touched/batch_id={batch_id}")

    def run(self, cells_path: str, schema, checkpoint: str, max_files: int | None = None) -> None:
        """Process everything available in ``cells_path`` and stop (available-now trigger).

        With the checkpoint of an earlier run, it goes on after the last batch of that run.
        An export that has a header but no year column by then is an error. ``max_files`` is the
        number of files in a micro-batch; by default, there are ``BATCHES_PER_RUN`` of these at most.
        """
        if max_files is None:
            found = self.spark.read.schema(schema).parquet(cells_path).inputFiles()
            max_files = max(1, -(-len(found) // BATCHES_PER_RUN))
        reader = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(cells_path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.getFileStatus(jpath).isDirectory():
            stream = reader.parquet(cells_path)
        else:
            # a single-file table: watch its folder for files of that name
            stream = reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
        q = (stream.writeStream.foreachBatch(self._process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        facts_mod.check_years(ingest.header_cells(self.spark.read.parquet(f"{self.root}/cells").drop("batch_id", "part"), self.files))

    def panel(self) -> DataFrame:
        touched = tables.read_optional(self.spark, f"{self.root}/touched")
        facts = self.spark.read.parquet(f"{self.root}/facts")
        latest = touched.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
        current = facts.join(latest, ["file_id", "batch_id"], "left_semi").drop("batch_id")
        return facts_mod.panel_from_facts(current)
