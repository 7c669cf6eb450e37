"""The panel straight from stored cells, against the one pivoted from joined value cells."""

import contextlib
import io
from datetime import datetime

from pyspark.sql import functions as F

from panelrisk.operators import ingest

CAPTIONS = {"A. TỔNG TÀI SẢN": "total_assets", "3. Doanh thu thuần": "net_revenue"}


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_cells_are_narrowed_before_they_are_shuffled(spark):
    # made-up exports: a re-upload with a blank and a junk amount, two scopes, a firm listed twice
    head = ["STT", "Mã", "Tên công ty", "Sàn", *[f"{cap} {scope} Quý: Hàng năm Năm: 2020" for cap in CAPTIONS for scope in ("Hợp nhất", "Riêng lẻ")]]
    exports = {1: [["1", "AAA", "A", "HNX", "1", "2", "3", "4"], ["2", "BBB", "B", "HNX", "", "5", None, "6"], ["3", "BBB", "B", "HNX", "7", "8", "", ""],
                   ["4", "CCC", "C", "HOSE", "9", "9", "9", "9"], ["5", "DDD", "D", "HNX", "", "", None, ""]],
               2: [["1", "AAA", "A", "HNX", "", "", "junk", "10"]],
               3: [["1", "BBB", "B", "HNX", None, "11", "", ""], ["2", "EEE", "E", "HNX", "junk", "", "", ""]]}
    times = {1: datetime(2021, 1, 1), 2: datetime(2021, 6, 1), 3: None}
    cells = spark.createDataFrame([(f, 0, r, c, v) for f, rows in exports.items() for r, row in enumerate([head, *rows]) for c, v in enumerate(row)] * 2,
                                  "file_id long, sheet_idx int, row_idx long, col_idx int, value string")
    files = spark.createDataFrame([(f, f"{f}.xlsx", "HNX", t) for f, t in times.items()], "file_id long, file_name string, expected_exchange string, uploaded_at timestamp")
    headers = ingest.header_cells(cells, files)
    firms = ingest.firm_rows(cells, headers)
    got = ingest.firm_year_panel(cells, headers, firms, CAPTIONS)
    wanted = {("AAA", "HNX", 2020, 1.0, None), ("BBB", "HNX", 2020, 7.0, 6.0), ("EEE", "HNX", 2020, None, None)}
    assert {tuple(r) for r in got.collect()} == wanted
    assert {tuple(r) for r in ingest.pivot_panel(ingest.value_cells(cells, headers, firms), CAPTIONS).collect()} == wanted
    stored = [spark.createDataFrame(df.collect(), df.schema) for df in (headers, firms)]
    assert "SortAggregate" not in plan(ingest.firm_year_panel(cells, *stored, CAPTIONS))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:  # as with firm tables too large to broadcast: values are joined where they were aggregated
        spark.conf.set(limit, "-1")
        assert "SortMergeJoin" not in plan(ingest.firm_year_panel(cells, *stored, CAPTIONS))
    finally:
        spark.conf.set(limit, before)
    far = firms.withColumn("row_idx", F.col("row_idx") + 2**62)  # row numbers that need the wide order
    moved = cells.withColumn("row_idx", F.when(F.col("row_idx") > 0, F.col("row_idx") + 2**62).otherwise(F.col("row_idx")))
    assert {tuple(r) for r in ingest.firm_year_panel(moved, headers, far, CAPTIONS).collect()} == wanted
