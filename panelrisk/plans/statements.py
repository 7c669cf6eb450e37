"""Statement ingest jobs: from sheet cells to the firm-year panel, with their audits.

Every function takes ``(spark, folder)``, where ``folder`` holds the
``sheet_cells`` and ``export_files`` tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions import text
from panelrisk.operators import ingest
from panelrisk.operators.joins import checked_broadcast
from panelrisk.plans import stages
from panelrisk.sources import tables
from panelrisk.sources.workbooks import export_paths, read_exports, with_file_ids

PANEL_COLUMNS = ["ticker", "exchange", "year", *spec.CORE_COLUMNS]


def statement_panel(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse every export into one firm-year panel of the six core indicators.

    Exports without a header row are skipped (see ``files_without_header``); an
    export with a header but no year column is an error. The panel, the skipped
    files and the per-file count of rejected firm rows are written to ``out_dir``,
    or to the work folder if none is given.
    """
    panel = stages.core_panel(spark, folder)
    if out_dir:
        tables.write_table(panel, f"{out_dir}/panel", partition_by=["year"])
    stages.publish(spark, folder, "files_without_header", lambda: skipped_files(spark, folder), out_dir)
    stages.publish(spark, folder, "rejected_per_file", lambda: rejected_counts(spark, folder), out_dir)
    return panel.select(*PANEL_COLUMNS)


def panel_from_workbooks(spark: SparkSession, workbooks: str, uploads: DataFrame) -> DataFrame:
    """The firm-year panel of a folder of workbooks or CSV exports, one per upload.

    ``uploads`` is the register of exports with a column ``workbook``, the path of each one's
    file. The cells are stored once as a table, from which every other job here can run too.
    """
    folder = _fresh_root(spark, "workbooks")
    cells = read_exports(spark, workbooks)
    tables.write_table(with_file_ids(cells, uploads, export_paths(spark, workbooks)), tables.table_path(folder, "sheet_cells"))
    tables.write_table(uploads.drop("workbook"), tables.table_path(folder, "export_files"))
    return statement_panel(spark, folder)


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Exports for which no header row was found."""
    return ingest.files_without_header(stages.cells(spark, folder), stages.export_files(spark, folder))


def rejected_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected firm rows per file and reason."""
    return rejected_firm_rows(spark, folder).groupBy("file_id", "reason").agg(F.count("*").alias("rows"))


def header_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Header cells of each export with their role, standard name, indicator and year."""
    return stages.headers(spark, folder).select(
        "file_id", "header_row", "col_idx", "header_text", "role", "std_name", "indicator",
        F.col("year").cast("int").alias("year"),
    )


def long_statement_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Every value-column cell of every kept firm row, raw text, before any pivot."""
    return stages.long_facts(spark, folder).select(
        "file_id", "row_idx", "col_idx", "ticker", "exchange",
        F.col("year").cast("int").alias("year"), "indicator", "scope", "value",
    )


def rejected_firm_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows below each header that are not valid firm rows, with the reason."""
    return ingest.rejected_rows(stages.cells(spark, folder), stages.headers(spark, folder), stages.firm_rows(spark, folder))


def _all_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    kept = stages.firm_rows(spark, folder).where(F.col("keep"))
    reported = (stages.value_cells(spark, folder)
                .where(~text.is_blank(F.col("value")))
                .select("file_id", "row_idx").distinct())
    return kept.join(reported, ["file_id", "row_idx"], "left_anti")


def all_missing_firms(spark: SparkSession, folder: str) -> DataFrame:
    """Firms whose every year cell is blank or missing in an export (distinct firms)."""
    return _all_missing_rows(spark, folder).select("ticker", "exchange", "company").distinct()


def duplicate_firm_years(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-year keys that appear under more than one exchange in the panel."""
    return (stages.core_panel(spark, folder).groupBy("ticker", "year")
            .agg(F.count("*").alias("rows")).where(F.col("rows") > 1))


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Raw firm rows, panel rows, tickers, years and all-missing firms per exchange and overall."""
    kept = stages.firm_rows(spark, folder).where(F.col("keep"))
    raw = kept.rollup("exchange").agg(
        F.grouping("exchange").alias("g"),
        F.count("*").alias("raw_rows"), F.count_distinct("ticker").alias("raw_tickers"))
    panel = stages.core_panel(spark, folder).rollup("exchange").agg(
        F.grouping("exchange").alias("g"),
        F.count("*").alias("panel_rows"), F.count_distinct("ticker").alias("panel_tickers"),
        F.sort_array(F.collect_set("year")).alias("years"))
    missing = all_missing_firms(spark, folder).rollup("exchange").agg(
        F.grouping("exchange").alias("g"), F.count("*").alias("all_missing"))
    # every exchange and the total have a row, with or without firms
    out = spark.createDataFrame([*((e, 0) for e in spec.EXCHANGES), (None, 1)], "exchange string, g int")
    for part in (raw, panel, missing):
        part = part.withColumnsRenamed({"exchange": "_e", "g": "_g"})
        out = out.join(part, F.col("exchange").eqNullSafe(F.col("_e")) & (F.col("g") == F.col("_g")), "left").drop("_e", "_g")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return out.select("exchange", *map(count, ["raw_rows", "raw_tickers", "panel_rows", "panel_tickers"]),
                      F.coalesce("years", F.array().cast("array<int>")).alias("years"), count("all_missing"))


def indicator_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator found, with its stock or flow class, files carrying it and
    firm-years reporting a non-blank value."""
    hdr = stages.headers(spark, folder).where(F.col("role") == "value")
    files = hdr.groupBy("indicator").agg(F.count_distinct("file_id").alias("files"))
    fy = (stages.value_cells(spark, folder).where(~text.is_blank(F.col("value")))
          .select("indicator", "ticker", "exchange", "year").distinct()
          .groupBy("indicator").agg(F.count("*").alias("firm_years")))
    return (files.join(fy, "indicator", "left")
            .select("indicator", text.indicator_kind(F.col("indicator")).alias("kind"), "files",
                    F.coalesce("firm_years", F.lit(0).cast("bigint")).alias("firm_years")))


def junk_cell_report(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank amount cells that are not decimal text, counted per file and exact text."""
    # few cells are junk, so they are picked before they meet their rows and columns
    junk = stages.cells(spark, folder).where(~text.is_blank(F.col("value")) & ~text.is_decimal_text(F.col("value")))
    found = ingest.value_cells(junk, stages.headers(spark, folder), stages.firm_rows(spark, folder))
    once = found.dropDuplicates(["file_id", "row_idx", "col_idx"])
    return once.groupBy("file_id", "value").agg(F.count("*").alias("cells"))


def export_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Facts whose numeric value changed between an export and its later re-upload.

    Uploads sharing a file name are ordered by time (unknown times oldest, then
    file id); each is paired with the one before it and compared with that one only.
    A name uploaded more than twice may thus list a fact once per pair. Facts are compared by
    ticker, year, indicator and scope; null against a number counts as a change.
    """
    files = stages.export_files(spark, folder)
    w = Window.partitionBy("file_name").orderBy(F.col("uploaded_at").asc_nulls_first(), "file_id")
    pairs = (files.select("file_id", "file_name", F.lag("file_id").over(w).alias("old_file"))
             .where(F.col("old_file").isNotNull())
             .select("file_name", F.col("old_file"), F.col("file_id").alias("new_file")))
    pb = checked_broadcast(pairs)
    paired = checked_broadcast(pairs.select(F.explode(F.array("old_file", "new_file")).alias("file_id")).distinct())
    facts = stages.long_facts(spark, folder).join(paired, "file_id", "left_semi").select(
        "file_id", "row_idx", "col_idx", "ticker", "year", "indicator", "scope",
        text.is_blank(F.col("value")).alias("blank"), text.parse_decimal(F.col("value")).alias("num"))
    # per file and fact, the first non-blank cell by column then row, as the panel reads it
    keyed = facts.groupBy("file_id", "ticker", "year", "indicator", "scope").agg(
        F.min_by("num", F.struct("blank", "col_idx", "row_idx")).alias("num"))
    k = ["new_file", "file_name", "ticker", "year", "indicator", "scope"]
    old = keyed.join(pb, keyed.file_id == pb.old_file).select(
        *[F.col(c).alias(f"o_{c}") for c in k], F.col("num").alias("old_value"))
    new = keyed.join(pb, keyed.file_id == pb.new_file).select(
        *[F.col(c).alias(f"n_{c}") for c in k], F.col("num").alias("new_value"))
    cond = [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in k]
    joined = old.join(new, cond, "full").select(
        *[F.coalesce(F.col(f"o_{c}"), F.col(f"n_{c}")).alias(c) for c in k], "old_value", "new_value")
    return joined.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "file_name", "ticker", F.col("year").cast("int").alias("year"), "indicator", "scope",
        "old_value", "new_value")


PANEL_CELL = ["ticker", "exchange", "year", "indicator"]


def panel_cells(spark: SparkSession, folder: str, indicators: dict[str, str] = spec.CORE_INDICATORS) -> DataFrame:
    """Non-blank cells of some indicators (caption to name), stored copies once, with the panel's order of choice."""
    stages.check_year_columns(spark, folder)
    column = F.create_map(*[F.lit(x) for pair in indicators.items() for x in pair])
    return (stages.value_cells(spark, folder)
            .where(F.col("indicator").isin(list(indicators)) & ~text.is_blank(F.col("value")))
            .dropDuplicates(["file_id", "row_idx", "col_idx"])
            .withColumns({"indicator": column[F.col("indicator")], "year": F.col("year").cast("int"),
                          "order": F.struct("recency", "col_idx", "row_idx")}))


def panel_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The export cell behind every value of the panel, and how many cells it was chosen from.

    A value that is junk in the chosen cell is null here and in the panel.
    """
    chosen = F.min_by(F.struct("value", "file_id", "row_idx", "col_idx", "scope"), "order").alias("cell")
    picked = panel_cells(spark, folder).groupBy(*PANEL_CELL).agg(chosen, F.count("*").alias("candidates"))
    return picked.select(*PANEL_CELL, text.parse_decimal(F.col("cell.value")).alias("value"),
                         F.col("cell.value").alias("raw_value"), "cell.file_id", "cell.row_idx", "cell.col_idx",
                         "cell.scope", "candidates")


def restated_panel_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per file name with several uploads: panel cells that differ from a panel without its re-uploads.

    Leaving out a name's re-uploads changes only the cells they supply, and each of those
    falls to the next choice from any other upload. So one ranking per panel cell serves all names.
    """
    name = Window.partitionBy("file_name")
    uploads = stages.export_files(spark, folder).select(
        "file_id", "file_name", F.count("*").over(name).alias("uploads"),
        F.row_number().over(name.orderBy(F.col("uploaded_at").asc_nulls_first(), "file_id")).alias("nth"))
    again = checked_broadcast(uploads.where("nth > 1").select("file_id", "file_name"))
    best = (panel_cells(spark, folder).join(again, "file_id", "left").groupBy(*PANEL_CELL, "file_name")
            .agg(F.min("order").alias("order"), F.min_by("value", "order").alias("value"))
            .withColumn("value", text.parse_decimal(F.col("value"))))
    choice = Window.partitionBy(*PANEL_CELL).orderBy("order")
    ranked = best.select("file_name", "value", F.row_number().over(choice).alias("rank"), F.lead("value").over(choice).alias("otherwise"))
    changed = (ranked.where((F.col("rank") == 1) & F.col("file_name").isNotNull() & ~F.col("value").eqNullSafe(F.col("otherwise")))
               .groupBy("file_name").agg(F.count("*").alias("changed_cells")))
    return (uploads.where("uploads > 1 AND nth = 1").join(changed, "file_name", "left")
            .select("file_name", "uploads", F.coalesce("changed_cells", F.lit(0)).alias("changed_cells")))


def _fresh_root(spark: SparkSession, name: str) -> str:
    import uuid

    return f"{tables.work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def incremental_statement_ingest(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Upsert exports into a stored panel batch by batch, in arrival order (by upload year).

    Without a ``store``, the one of these inputs in the work folder is used. A further call
    goes on after the last committed batch, and batches that came before change nothing.
    """
    from panelrisk.streaming.incremental import PanelStore, arrival_batch, arrival_years

    cells = stages.cells(spark, folder)
    files = stages.export_files(spark, folder)
    st = PanelStore(spark, store or tables.stage_path(spark, "panel-store", stages._key(spark, folder, stages.STATEMENT_TABLES)))
    years = arrival_years(files)
    for y in years:
        st.apply_batch(cells, arrival_batch(files, y))
    return st.panel().select(*PANEL_COLUMNS)


def stream_statement_exports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Read sheet cells as a stream (the register as a static table) and maintain the
    core panel; returns the panel once everything available is processed.

    Without a ``root``, progress is kept in the work folder under these inputs, so a further
    call goes on where the last one stopped.
    """
    from panelrisk.streaming.stream import StreamingPanel

    root = root or tables.stage_path(spark, "panel-stream", stages._key(spark, folder, stages.STATEMENT_TABLES))
    sp = StreamingPanel(spark, root, stages.export_files(spark, folder))
    sp.run(tables.table_path(folder, "sheet_cells"), tables.SHEET_CELLS_SCHEMA, f"{root}/checkpoint")
    return sp.panel().select(*PANEL_COLUMNS)
