"""Stage tables shared by the jobs.

Each stage is written once per set of inputs and parameters under the work
folder and read back, so jobs downstream of the panel start from stored
Parquet (lineage cut, executor loss costs one stage) instead of re-parsing
every export. The key of a stage is the fingerprint of its input files plus
its parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk import __version__, spec
from panelrisk.operators import ingest
from panelrisk.sources import tables
from panelrisk.streaming.facts import check_years

STATEMENT_TABLES = ["sheet_cells", "export_files"]
ALL_TABLES = ["sheet_cells", "export_files", "finance_tickers"]
PANEL_KEYS = ["ticker", "exchange", "year"]


def _rules() -> str:
    """The constants that decide results; a changed one gives new stage tables."""
    return repr(sorted((k, repr(v)) for k, v in vars(spec).items() if k.isupper()))


def _key(spark: SparkSession, folder: str, names: list[str], **params) -> dict:
    return {"inputs": tables.input_fingerprint(spark, folder, names), "folder": folder,
            "version": __version__, "rules": _rules(), **params}


def publish(spark: SparkSession, folder: str, name: str, build, out_dir: str | None = None,
            partition_by: list[str] | None = None) -> str:
    """Write a result table: to ``out_dir``, or once per set of inputs to the work folder."""
    if out_dir:
        return tables.write_table(build(), f"{out_dir}/{name}", partition_by=partition_by)
    path = tables.stage_path(spark, name, _key(spark, folder, ALL_TABLES))
    tables.materialize(spark, build, path, partition_by=partition_by)
    return path


def cells(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "sheet_cells")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "export_files")


def finance_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "finance_tickers")


def headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header cells of every export (small: one row per file and column)."""
    path = tables.stage_path(spark, "headers", _key(spark, folder, STATEMENT_TABLES))
    return tables.materialize(
        spark, lambda: ingest.header_cells(cells(spark, folder), export_files(spark, folder)), path)


def firm_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Firm rows (ticker, exchange, company, keep flag) of every export."""
    path = tables.stage_path(spark, "firm_rows", _key(spark, folder, STATEMENT_TABLES))
    return tables.materialize(
        spark, lambda: ingest.firm_rows(cells(spark, folder), headers(spark, folder)), path)


def value_cells(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.value_cells(cells(spark, folder), headers(spark, folder), firm_rows(spark, folder))


def long_facts(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.long_facts(cells(spark, folder), headers(spark, folder), firm_rows(spark, folder))


_METADATA: dict[tuple, object] = {}


def indicator_names(spark: SparkSession, folder: str) -> list[str]:
    """Distinct indicator captions found in value headers, core ones first.

    Header metadata only (at most a few hundred captions), collected to name the
    panel columns; remembered per header table within the process.
    """
    memo = ("names", tables.stage_path(spark, "headers", _key(spark, folder, STATEMENT_TABLES)))
    if memo in _METADATA:
        return list(_METADATA[memo])
    found = [r[0] for r in headers(spark, folder).where(F.col("role") == "value")
             .select("indicator").distinct().collect()]
    core = [c for c in spec.CORE_INDICATORS if c in found]
    names = core + sorted(c for c in found if c not in spec.CORE_INDICATORS)
    _METADATA[memo] = names
    return list(names)


def check_year_columns(spark: SparkSession, folder: str) -> None:
    """Refuse exports that have a header row but no year column."""
    memo = ("year_check", tables.stage_path(spark, "headers", _key(spark, folder, STATEMENT_TABLES)))
    if memo in _METADATA:
        return
    check_years(headers(spark, folder))
    _METADATA[memo] = True


def core_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Firm-year panel of the six core indicators (stored partitioned by year).

    Its rows are those of the full panel: a firm-year with any non-blank value.
    """
    df, _ = full_panel(spark, folder)
    return df.select("ticker", "exchange", "year", *spec.CORE_COLUMNS)


def indicator_columns(spark: SparkSession, folder: str) -> dict[str, str]:
    """Every indicator found, mapped to its panel column: core ones by standard name,
    others as ``ind_<n>`` in caption order."""
    out: dict[str, str] = {}
    extra = 0
    for cap in indicator_names(spark, folder):
        if cap in spec.CORE_INDICATORS:
            out[cap] = spec.CORE_INDICATORS[cap]
        else:
            extra += 1
            out[cap] = f"ind_{extra}"
    return out


def full_panel(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, str]]:
    """Firm-year panel with every indicator found, and the caption-to-column map."""
    check_year_columns(spark, folder)
    cols = indicator_columns(spark, folder)
    path = tables.stage_path(spark, "full_panel", _key(spark, folder, STATEMENT_TABLES, columns=cols))
    df = tables.materialize(
        spark, lambda: ingest.firm_year_panel(cells(spark, folder), headers(spark, folder), firm_rows(spark, folder), cols), path,
        partition_by=["year"])
    return df.select("ticker", "exchange", F.col("year").cast("int").alias("year"),
                     *cols.values()), cols


def annotated_panel(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, str]]:
    """Every full-panel row with its cleaning flags, filled stocks, features and label."""
    from panelrisk.operators import cleaning

    panel, cols = full_panel(spark, folder)
    path = tables.stage_path(spark, "annotated", _key(spark, folder, ALL_TABLES, columns=cols))
    df = tables.materialize(
        spark, lambda: cleaning.annotate(panel, cols, finance_tickers(spark, folder)), path)
    return df, cols


def featured(spark: SparkSession, folder: str) -> DataFrame:
    """The featured table, stored partitioned by year."""
    from panelrisk.operators import cleaning

    ann, cols = annotated_panel(spark, folder)
    path = tables.stage_path(spark, "featured", _key(spark, folder, ALL_TABLES, columns=cols))
    df = tables.materialize(spark, lambda: cleaning.featured(ann), path, partition_by=["year"])
    return df.select(*[F.col(c).cast("int").alias(c) if c in ("year", "target") else F.col(c)
                       for c in cleaning.FEATURED_COLUMNS])


def supervised(spark: SparkSession, folder: str, exclude_finance: bool = False) -> DataFrame:
    from panelrisk.operators import cleaning

    return cleaning.supervised(featured(spark, folder), exclude_finance)
