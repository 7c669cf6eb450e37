from pyspark.sql import functions as F

from panelrisk.functions import text


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_match_form_folds_whitespace_accents_and_d(spark):
    assert one(spark, text.match_form, "Tên\ncông ty") == "ten cong ty"
    assert one(spark, text.match_form, "ĐỒNG") == "dong"
    assert one(spark, text.match_form, " Mã ") == "ma"
    assert one(spark, text.match_form, "TÊN CÔNG TY") == "ten cong ty"
    assert one(spark, text.match_form, None) == ""


def test_header_indicator_and_year(spark):
    h = "1. Nợ ngắn hạn Hợp nhất Năm: 2021"
    assert one(spark, text.header_indicator, h) == "1. Nợ ngắn hạn"
    assert one(spark, text.header_year, h) == 2021
    assert one(spark, text.header_indicator, "X Năm:2020") == "X"
    assert one(spark, text.header_year, "X Năm:2020") == 2020
    assert one(spark, text.header_year, "Sàn") is None
    multi = "3. Doanh thu thuần\nRiêng lẻ\nQuý: Hàng năm\nNăm: 2012"
    assert one(spark, text.header_indicator, multi) == "3. Doanh thu thuần"
    assert one(spark, text.header_scope, multi) == "Riêng lẻ"


def test_exchange_normalisation(spark):
    assert one(spark, text.normalize_exchange, " hsx ") == "HOSE"
    assert one(spark, text.normalize_exchange, " Hose") == "HOSE"
    assert one(spark, text.normalize_exchange, "hnx") == "HNX"


def test_indicator_kind_needs_accents(spark):
    assert one(spark, text.indicator_kind, "3. Doanh thu thuần") == "flow"
    assert one(spark, text.indicator_kind, "1. Nợ ngắn hạn") == "stock"
    assert one(spark, text.indicator_kind, "Loi nhuan") == "stock"


def test_decimal_parsing_rejects_junk(spark):
    good = {"12": 12.0, "-5": -5.0, "1234.0": 1234.0, ".5": 0.5}
    for s, v in good.items():
        assert one(spark, text.parse_decimal, s) == v
    for junk in ["-", "N/A", "#VALUE!", "NaN", "inf", "12d", "1.234.567.890", "(1.200)", " ", "", "0x1F",
                 "2,500,000,000", "không có dữ liệu"]:
        assert one(spark, text.parse_decimal, junk) is None
