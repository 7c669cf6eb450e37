"""Ingest of statement exports stored as sheet cells.

A data sheet is a grid: preamble rows, one header row, one row per firm and a
few footer rows. Cells arrive as ``(file_id, sheet_idx, row_idx, col_idx,
value)``. The operators here find each file's header row, classify its columns
(id columns, value columns holding an indicator and a year, ignored columns),
attach ticker and exchange to every firm row, and melt the value columns into
long facts. All of it is joins and aggregates on the cell table; only header
cells (a few hundred per file) are ever broadcast, and only behind a size check.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.functions import text
from panelrisk.operators.joins import checked_broadcast

ID_MATCH_FORMS = list(spec.ID_HEADERS)


def normalized_files(export_files: DataFrame) -> DataFrame:
    """Export register with the expected exchange normalised and a recency order.

    ``recency`` sorts newer uploads first: uploads with a time before those
    without, later times first, then higher file ids first.
    """
    return export_files.select(
        "file_id",
        "file_name",
        text.normalize_exchange(F.col("expected_exchange")).alias("expected_exchange"),
        "uploaded_at",
        F.struct(
            F.col("uploaded_at").isNull().alias("no_time"),
            F.coalesce(-F.unix_micros(F.col("uploaded_at").cast("timestamp")), F.lit(0)).alias("neg_time"),
            (-F.col("file_id")).alias("neg_file"),
        ).alias("recency"),
    )


def header_positions(cells: DataFrame, search_rows: int = spec.HEADER_SEARCH_ROWS) -> DataFrame:
    """Header row of each file: the lowest first-sheet row among the first ``search_rows``
    whose cells' match forms include all four id headers. Files without one give no row."""
    top = (
        cells.where((F.col("sheet_idx") == 0) & (F.col("row_idx") < search_rows)
                    & F.col("value").isNotNull())
        .select("file_id", "row_idx", text.match_form(F.col("value")).alias("m"))
        .where(F.col("m").isin(ID_MATCH_FORMS))
    )
    return (
        top.groupBy("file_id", "row_idx")
        .agg(F.count_distinct("m").alias("ids"))
        .where(F.col("ids") == len(ID_MATCH_FORMS))
        .groupBy("file_id")
        .agg(F.min("row_idx").alias("header_row"))
    )


def header_cells(cells: DataFrame, export_files: DataFrame,
                 search_rows: int = spec.HEADER_SEARCH_ROWS) -> DataFrame:
    """One row per header cell of each file that has a header row.

    ``role`` is ``id`` for the four id headers (with their standard name),
    ``value`` for headers holding a year (with indicator caption, year and
    scope), ``ignored`` otherwise. File attributes ride along for later joins.
    """
    pos = header_positions(cells, search_rows)
    hdr = (
        cells.where((F.col("sheet_idx") == 0) & (F.col("row_idx") < search_rows))
        .join(pos, "file_id")
        .where(F.col("row_idx") == F.col("header_row"))
        .select("file_id", "header_row", "col_idx", F.col("value").alias("header_text"))
        .groupBy("file_id", "header_row", "col_idx")
        .agg(F.max("header_text").alias("header_text"))
    )
    m = text.match_form(F.col("header_text"))
    std = F.lit(None).cast("string")
    for k, v in spec.ID_HEADERS.items():
        std = F.when(m == k, F.lit(v)).otherwise(std)
    year = text.header_year(F.col("header_text"))
    role = F.when(m.isin(ID_MATCH_FORMS), "id").when(year.isNotNull(), "value").otherwise("ignored")
    files = normalized_files(export_files)
    return (
        hdr.withColumn("role", role)
        .withColumn("std_name", F.when(F.col("role") == "id", std))
        .withColumn("indicator", F.when(F.col("role") == "value", text.header_indicator(F.col("header_text"))))
        .withColumn("year", F.when(F.col("role") == "value", year))
        .withColumn("scope", F.when(F.col("role") == "value", text.header_scope(F.col("header_text"))))
        .join(files, "file_id", "left")
    )


def files_without_header(cells: DataFrame, export_files: DataFrame,
                         search_rows: int = spec.HEADER_SEARCH_ROWS) -> DataFrame:
    """Registered exports for which no header row was found; they are skipped."""
    pos = header_positions(cells, search_rows)
    return export_files.join(pos, "file_id", "left_anti").select("file_id", "file_name")


def files_without_year_column(headers: DataFrame) -> DataFrame:
    """Files with a header row but no value column; ingest refuses them."""
    return (
        headers.groupBy("file_id", "file_name")
        .agg(F.count_if(F.col("role") == "value").alias("value_columns"))
        .where(F.col("value_columns") == 0)
    )


def firm_rows(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per sheet row below the header that has an id cell, with its ticker, exchange and company.

    ``ticker`` is the ticker cell collapsed and trimmed (case kept), ``exchange``
    the exchange cell normalised, ``company`` the trimmed name; each is null when
    no cell is stored. ``keep`` applies the firm-row rule: a ticker that is not
    empty or NAN, on the file's expected exchange.
    """
    hb = checked_broadcast(headers.where(F.col("role") == "id").select(
        "file_id", "col_idx", "std_name", "header_row", "expected_exchange"))
    below = (cells.where(F.col("sheet_idx") == 0).join(hb, ["file_id", "col_idx"])
             .where(F.col("row_idx") > F.col("header_row")))

    def pick(name: str):
        # last column of that name wins on a collision, as in a wide frame rename
        return F.max_by(F.col("value"), F.when(F.col("std_name") == name, F.col("col_idx")))

    rows = below.groupBy("file_id", "row_idx").agg(
        pick("ticker").alias("raw_ticker"),
        pick("exchange").alias("raw_exchange"),
        pick("company").alias("raw_company"),
        F.max(F.col("std_name") == "ticker").alias("has_ticker"),
        F.max(F.col("std_name") == "exchange").alias("has_exchange"),
        F.max(F.col("std_name") == "company").alias("has_company"),
        F.first("expected_exchange").alias("expected_exchange"),
        F.count("value").alias("non_null_cells"),
    )
    ticker = F.when(F.col("has_ticker"), text.collapse_ws(F.col("raw_ticker")))
    exchange = F.when(F.col("has_exchange"), text.normalize_exchange(F.col("raw_exchange")))
    company = F.when(F.col("has_company"), text.trim_ws(F.col("raw_company")))
    out = rows.select(
        "file_id", "row_idx",
        ticker.alias("ticker"), exchange.alias("exchange"), company.alias("company"),
        "expected_exchange", "non_null_cells",
    )
    no_ticker = (F.col("ticker").isNull() | (F.col("ticker") == "") | (F.upper(F.col("ticker")) == "NAN"))
    wrong_exchange = ~F.coalesce(F.col("exchange") == F.col("expected_exchange"), F.lit(False))
    return out.withColumn("keep", ~no_ticker & ~wrong_exchange).withColumn(
        "reason",
        F.when(no_ticker, F.lit("no_ticker")).when(wrong_exchange, F.lit("wrong_exchange")),
    )


def rejected_rows(cells: DataFrame, headers: DataFrame, firms: DataFrame) -> DataFrame:
    """Rows below each header that hold a cell but fail the firm-row rule, with a reason.

    ``firms`` are the rows with an id cell (see ``firm_rows``); a row without one has no ticker.
    """
    pos = checked_broadcast(headers.select("file_id", "header_row").distinct())
    filled = (cells.where((F.col("sheet_idx") == 0) & F.col("value").isNotNull()).join(pos, "file_id")
              .where(F.col("row_idx") > F.col("header_row")).select("file_id", "row_idx").distinct())
    return (
        filled.join(firms.select("file_id", "row_idx", "ticker", "exchange", "keep", "reason"), ["file_id", "row_idx"], "left")
        .where(~F.coalesce("keep", F.lit(False)))
        .select("file_id", "row_idx", "ticker", "exchange", F.coalesce("reason", F.lit("no_ticker")).alias("reason"))
    )


def value_cells(cells: DataFrame, headers: DataFrame, kept: DataFrame) -> DataFrame:
    """Stored cells of value columns in kept firm rows, with their firm and column facts.

    Repeated stored copies of a cell are all returned; callers aggregate them away.
    """
    hv = checked_broadcast(
        headers.where(F.col("role") == "value")
        .select("file_id", "col_idx", "header_row", "indicator", "year", "scope", "recency")
    )
    vc = (cells.where(F.col("sheet_idx") == 0)
          .join(hv, ["file_id", "col_idx"])
          .where(F.col("row_idx") > F.col("header_row")))
    firms = kept.where(F.col("keep")).select("file_id", "row_idx", "ticker", "exchange")
    return vc.join(firms, ["file_id", "row_idx"]).select(
        "file_id", "row_idx", "col_idx", "ticker", "exchange", "year", "indicator", "scope",
        "value", "recency",
    )


def long_facts(cells: DataFrame, headers: DataFrame, kept: DataFrame) -> DataFrame:
    """Every value-column cell of every kept firm row, blank and missing ones included.

    The grid of kept rows by value columns of their file is left-joined to the
    stored cells (copies collapsed), so a cell that was never stored appears with
    a null value. Raw text is kept; nothing is coerced.
    """
    hv = checked_broadcast(
        headers.where(F.col("role") == "value")
        .select("file_id", "col_idx", "indicator", "year", "scope")
    )
    grid = (kept.where(F.col("keep")).select("file_id", "row_idx", "ticker", "exchange")
            .join(hv, "file_id"))
    stored = (cells.where(F.col("sheet_idx") == 0)
              .groupBy("file_id", "row_idx", "col_idx")
              .agg(F.max("value").alias("value")))
    return grid.join(stored, ["file_id", "row_idx", "col_idx"], "left").select(
        "file_id", "row_idx", "col_idx", "ticker", "exchange", "year", "indicator", "scope", "value",
    )


def pivot_panel(values: DataFrame, indicators: dict[str, str]) -> DataFrame:
    """Firm-year panel: per ticker, exchange and year, the first non-blank cell of each
    indicator, newest upload first, then by column and row; then decimal text to double.

    One aggregate with a ``min_by`` per indicator replaces a pivot: each ``min_by``
    only sees rows of its indicator (the ordering key is null elsewhere), and being
    a declarative aggregate it combines map-side before the shuffle.
    ``indicators`` maps source captions to output column names, in output order.
    """
    nb = values.where(~text.is_blank(F.col("value")))
    order = F.struct("recency", "col_idx", "row_idx")
    aggs = [
        F.min_by(F.col("value"), F.when(F.col("indicator") == cap, order)).alias(name)
        for cap, name in indicators.items()
    ]
    panel = nb.groupBy("ticker", "exchange", "year").agg(*aggs)
    return panel.select(
        "ticker", "exchange", F.col("year").cast("int").alias("year"),
        *[text.parse_decimal(F.col(name)).alias(name) for name in indicators.values()],
    )


def firm_year_panel(cells: DataFrame, headers: DataFrame, kept: DataFrame, indicators: dict[str, str]) -> DataFrame:
    """The panel of ``pivot_panel`` straight from stored cells.

    The cells of a sheet row and year are first narrowed to one row with each indicator's first
    non-blank cell, where they are read; only these rows are shuffled and joined to their firms.
    ``place`` numbers the value columns of all exports, newest upload first, so that cells are
    ranked by plain numbers and aggregated by hash instead of sorted.
    """
    captions = F.array(*[F.lit(cap) for cap in indicators])
    columns = headers.where(F.col("role") == "value")
    hv = checked_broadcast(columns.select(
        "file_id", "col_idx", "header_row", "year", F.row_number().over(Window.orderBy("recency", "col_idx")).cast("long").alias("place"),
        F.array_position(captions, F.col("indicator")).cast("int").alias("nth")))
    found = (cells.where((F.col("sheet_idx") == 0) & ~text.is_blank(F.col("value")))
             .join(hv, ["file_id", "col_idx"]).where(F.col("row_idx") > F.col("header_row"))
             .select("file_id", "row_idx", "year", "nth", "place", text.parse_decimal(F.col("value")).alias("number")))
    place = {name: F.when(F.col("nth") == i, F.col("place")) for i, name in enumerate(indicators.values(), 1)}
    rows = found.groupBy("file_id", "row_idx", "year").agg(
        *[F.min_by("number", at).alias(name) for name, at in place.items()],
        *[F.min(at).alias(f"{name}_at") for name, at in place.items()])
    firms = kept.where(F.col("keep")).select("file_id", "row_idx", "ticker", "exchange")
    # by place, then by row
    last = firms.agg(F.max("row_idx")).first()[0] or 0
    if (last + 1) * (columns.count() + 1) < 2**63:
        order = {name: F.col(f"{name}_at") * F.lit(last + 1) + F.col("row_idx") for name in indicators.values()}
    else:  # two 64-bit numbers fill a decimal
        order = {name: (F.col(f"{name}_at").cast("decimal(19,0)") * F.lit(Decimal(10**19)) + F.col("row_idx")).cast("decimal(38,0)")
                 for name in indicators.values()}
    # one row per firm and year, so that the rows are joined where they were aggregated instead of being shuffled and sorted again
    firm_years = firms.join(checked_broadcast(columns.select("file_id", "year").distinct()), "file_id").hint("shuffle_hash")
    return (rows.join(firm_years, ["file_id", "row_idx", "year"]).groupBy("ticker", "exchange", "year")
            .agg(*[F.min_by(name, by).alias(name) for name, by in order.items()])
            .select("ticker", "exchange", F.col("year").cast("int").alias("year"), *indicators.values()))
