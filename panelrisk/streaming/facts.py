"""Per-file facts: the mergeable unit of the panel.

For a set of exports, each file's winning non-blank cell per ticker, exchange,
year and indicator is kept with its ordering key (upload recency, column,
row). The panel is the minimum of those keys across files, and a minimum is
order-free and idempotent, so facts computed batch by batch (in any order, any
number of times) merge into exactly the panel computed over all files at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions import text
from panelrisk.operators import ingest
from panelrisk.sources import tables

FACT_COLUMNS = ["file_id", "ticker", "exchange", "year", "indicator", "value", "recency", "col_idx", "row_idx"]


def file_facts(cells: DataFrame, export_files: DataFrame, complete: bool = True) -> DataFrame:
    """Winning non-blank cell per file and firm-year indicator, with its ordering key.

    ``complete`` files are checked as in the batch job: a header without a year column is an error.
    """
    # stored, as each step below would search the cells for headers anew
    tables.work_dir(cells.sparkSession)
    headers = ingest.header_cells(cells, export_files).checkpoint()
    if complete:
        check_years(headers)
    kept = ingest.firm_rows(cells, headers)
    vals = ingest.value_cells(cells, headers, kept).where(~text.is_blank(F.col("value")))
    order = F.struct("recency", "col_idx", "row_idx")
    best = vals.groupBy("file_id", "ticker", "exchange", "year", "indicator").agg(
        F.min_by(F.struct("value", "recency", "col_idx", "row_idx"), order).alias("w"))
    return best.select("file_id", "ticker", "exchange", "year", "indicator", "w.value", "w.recency",
                       "w.col_idx", "w.row_idx")


def check_years(headers: DataFrame) -> None:
    """Refuse exports that have a header row but no year column."""
    if bad := ingest.files_without_year_column(headers).limit(10).collect():
        raise ValueError(f"exports without a year column: {', '.join(f'{r.file_id} ({r.file_name})' for r in bad)}")


def panel_from_facts(facts: DataFrame, indicators: dict[str, str] | None = None) -> DataFrame:
    """Core panel from stored facts (same rule as the batch pivot)."""
    indicators = spec.CORE_INDICATORS if indicators is None else indicators
    return ingest.pivot_panel(facts, indicators)
