import contextlib
import io
import random

import pytest
from pyspark.sql import functions as F

from panelrisk.plans import bundle, statements
from panelrisk.plans.sql import reference_sql
from panelrisk.streaming.facts import file_facts
from panelrisk.streaming.incremental import PanelStore
from panelrisk.streaming.stream import StreamingPanel
from comparison import compare, duckdb_frame


def test_folds_are_stratified_and_deterministic(spark, data_root):
    folder = f"{data_root}/sf0.001"
    f1 = bundle.stratified_folds(spark, folder)
    sizes = f1.groupBy("target", "fold").count().collect()
    for t in (0, 1):
        c = [r["count"] for r in sizes if r.target == t]
        assert len(c) == 5 and max(c) - min(c) <= 1
    train = bundle.latest_bundle(spark, folder).split("train").count()
    assert f1.count() == train == f1.select("ticker", "year").distinct().count()
    again = {(r.ticker, r.year): r.fold for r in bundle.stratified_folds(spark, folder).collect()}
    assert again == {(r.ticker, r.year): r.fold for r in f1.collect()}


def test_any_batch_order_and_replay_give_the_panel(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    cells = spark.read.parquet(f"{folder}/sheet_cells.parquet")
    files = spark.read.parquet(f"{folder}/export_files.parquet")
    ids = [r.file_id for r in files.select("file_id").collect()]
    random.Random(1).shuffle(ids)
    batches = [ids[i::3] for i in range(3)]
    store = PanelStore(spark, str(tmp_path / "store"))
    for b in batches + [batches[0]]:
        store.apply_batch(cells, files.where(F.col("file_id").isin(b)))
    # a restarted store object resumes from the committed log
    resumed = PanelStore(spark, str(tmp_path / "store"))
    assert resumed.apply_batch(cells, files.where(F.col("file_id").isin(batches[1]))) is None
    ref = duckdb_frame(reference_sql("statement_panel"), folder, ["sheet_cells", "export_files"])
    assert compare(resumed.panel().select(*statements.PANEL_COLUMNS), ref) == []


def test_a_batch_rewrites_only_the_slots_it_touches(spark, tmp_path):
    # made-up exports of one firm and one year each
    def cells(file_id, ticker, year, value):
        head = ["STT", "Mã", "Tên công ty", "Sàn", f"A. TỔNG TÀI SẢN Hợp nhất Quý: Hàng năm Năm: {year}"]
        return [(file_id, 0, row, col, text) for row, line in enumerate([head, ["1", ticker, "Co", "HNX", value]]) for col, text in enumerate(line)]

    register = "file_id long, file_name string, expected_exchange string, uploaded_at timestamp"
    sheet = "file_id long, sheet_idx int, row_idx long, col_idx int, value string"
    store = PanelStore(spark, str(tmp_path))
    for i, export in enumerate([("AAA", 2019, "1"), ("BBB", 2020, "2"), ("AAA", 2019, ""), ("AAA", 2019, "4")]):
        before = store.versions()
        store.apply_batch(spark.createDataFrame(cells(i, *export), sheet), spark.createDataFrame([(i, "x", "HNX", None)], register))
        changed = {s for s, b in store.versions().items() if before.get(s) != b}
        assert {s.split("-")[0] for s in changed} == ({str(export[1])} if export[2] else set())
    assert {(r.ticker, r.year, r.total_assets) for r in store.panel().collect()} == {("AAA", 2019, 4.0), ("BBB", 2020, 2.0)}
    with pytest.raises(ValueError, match="without a year column"):
        store.apply_batch(spark.createDataFrame([c for c in cells(9, "CCC", 2020, "1") if c[3] < 4], sheet), spark.createDataFrame([(9, "x", "HNX", None)], register))


def test_a_stopped_stream_goes_on(spark, data_root, tmp_path, monkeypatch):
    folder = f"{data_root}/sf0.001"
    arriving = tmp_path / "in" / "sheet_cells.parquet"
    spark.read.parquet(f"{folder}/sheet_cells.parquet").repartition(3).write.parquet(str(arriving))
    spark.read.parquet(f"{folder}/export_files.parquet").write.parquet(str(tmp_path / "in" / "export_files.parquet"))
    process, seen = StreamingPanel._process, []

    def stops(self, batch, batch_id):
        if batch_id == 1 and 1 not in seen:
            seen.append(batch_id)
            raise RuntimeError("stopped")
        seen.append(batch_id)
        process(self, batch, batch_id)

    monkeypatch.setattr(StreamingPanel, "_process", stops)
    run = lambda: statements.stream_statement_exports(spark, str(tmp_path / "in"), root=str(tmp_path / "stream"))
    with pytest.raises(Exception, match="stopped"):
        run()
    got = run()
    assert seen == [0, 1, 1, 2]
    ref = duckdb_frame(reference_sql("statement_panel"), folder, ["sheet_cells", "export_files"])
    assert compare(got, ref) == []


def test_stream_gives_the_panel(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    got = statements.stream_statement_exports(spark, folder, root=str(tmp_path / "stream"))
    ref = duckdb_frame(reference_sql("statement_panel"), folder, ["sheet_cells", "export_files"])
    assert compare(got, ref) == []


def test_headers_are_searched_once_per_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    cells, files = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("sheet_cells", "export_files"))
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        file_facts(cells, files).explain()
    assert plan.getvalue().count("FileScan parquet") == 2  # firm rows and value cells


def test_many_files_arrive_in_few_batches(spark, data_root, tmp_path):
    folder, arriving = f"{data_root}/sf0.001", str(tmp_path / "sheet_cells.parquet")
    cells = spark.read.parquet(f"{folder}/sheet_cells.parquet")
    cells.repartition(9).write.parquet(arriving)
    stream = StreamingPanel(spark, str(tmp_path / "stream"), spark.read.parquet(f"{folder}/export_files.parquet"))
    stream.run(arriving, cells.schema, str(tmp_path / "checkpoint"))
    assert len(list((tmp_path / "stream" / "touched").glob("batch_id=*"))) == 3
