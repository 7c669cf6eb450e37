"""Worked panel: the cleaning rules on a small panel built in the test."""

from pyspark.sql import functions as F

from panelrisk import spec
from panelrisk.operators import cleaning

# made up for the test: tickers, amounts and the finance flag are invented
ROWS = [
    ("AAA", "HNX", 2020, 1000.0, 400.0, 200.0, 500.0, 800.0, 80.0),
    ("AAA", "HNX", 2021, None, 450.0, 300.0, 600.0, 1000.0, 50.0),
    ("AAA", "HNX", 2022, 1200.0, 500.0, 0.0, 600.0, 1000.0, 20.0),
    ("BBB", "HOSE", 2020, 500.0, 200.0, 100.0, 250.0, 400.0, 40.0),
    ("BBB", "HOSE", 2021, 900.0, None, None, None, None, 10.0),
    ("BBB", "HOSE", 2022, None, 220.0, 110.0, 260.0, 500.0, 10.0),
    ("BBB", "HOSE", 2023, 600.0, 240.0, 120.0, 300.0, -5.0, 1.0),
    ("BBB", "HOSE", 2024, None, 260.0, 130.0, 300.0, 300.0, 30.0),
    ("ACB", "HOSE", 2022, 100.0, 50.0, 25.0, 60.0, 40.0, 4.0),
    ("ACB", "HOSE", 2023, 100.0, 50.0, 25.0, 60.0, 40.0, -4.0),
    ("ACB", "HOSE", 2024, 100.0, 50.0, 25.0, 60.0, 40.0, None),
]
SCHEMA = ("ticker string, exchange string, year int, total_assets double, current_assets double, "
          "current_liabilities double, total_liabilities double, net_revenue double, pretax_profit double")


def annotated(spark, extra_rows=()):
    panel = spark.createDataFrame(list(ROWS) + list(extra_rows), SCHEMA)
    fin = spark.createDataFrame([("ACB", "Ngân hàng")], "ticker string, sector string")
    return cleaning.annotate(panel, dict(spec.CORE_INDICATORS), fin).cache()


def test_worked_panel(spark):
    ann = annotated(spark)
    feat = {(r.ticker, r.year): r for r in cleaning.featured(ann).collect()}
    assert set(feat) == {("AAA", 2020), ("AAA", 2021), ("BBB", 2020), ("BBB", 2022), ("BBB", 2024),
                         ("ACB", 2022), ("ACB", 2023)}
    a20 = feat[("AAA", 2020)]
    assert (a20.cr, a20.ros, a20.ds, a20.tat) == (2.0, 0.1, 0.625, 0.8)
    assert a20.ros_next == 0.05 and a20.target == 0
    assert feat[("AAA", 2021)].target == 1  # labelled by the 2022 row that is not featured
    assert feat[("BBB", 2020)].target is None  # next surviving year is 2022
    assert feat[("BBB", 2022)].tat == 1.0  # assets filled with 500 from 2020, not 900
    assert feat[("BBB", 2024)].tat == 0.5  # assets filled with 600 from the dropped 2023 row
    assert feat[("ACB", 2022)].is_finance and feat[("ACB", 2022)].target == 1
    sup = cleaning.supervised(cleaning.featured(ann)).count()
    assert sup == 3
    assert cleaning.supervised(cleaning.featured(ann), exclude_finance=True).count() == 2
    funnel = {(r.stage, r.year): r.rows for r in cleaning.funnel(ann).collect()}
    assert [funnel[(s, None)] for s in cleaning.STAGES] == [11, 9, 8, 7, 3]


def test_duplicate_ticker_years_are_quarantined(spark):
    ann = annotated(spark, [("AAA", "HOSE", 2021, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
    feat = {(r.ticker, r.year) for r in cleaning.featured(ann).collect()}
    assert ("AAA", 2021) not in feat
    assert ann.where(F.col("dup_rows") > 1).count() == 2
