"""Names and constants shared by the jobs.

Column names and thresholds are parameters of the operators; the values here
are the defaults the jobs use.
"""

from __future__ import annotations

# Source labels of the six core indicators (Vietnamese statement captions) and
# the standard column names they become in the panel, in panel column order.
CORE_INDICATORS: dict[str, str] = {
    "A. TỔNG TÀI SẢN": "total_assets",
    "I. TÀI SẢN NGẮN HẠN": "current_assets",
    "1. Nợ ngắn hạn": "current_liabilities",
    "I. TỔNG NỢ PHẢI TRẢ": "total_liabilities",
    "3. Doanh thu thuần": "net_revenue",
    "1. Lợi nhuận trước thuế (GT)": "pretax_profit",
}
CORE_COLUMNS: list[str] = list(CORE_INDICATORS.values())

# Match forms of the four id headers and the standard names they map to.
ID_HEADERS: dict[str, str] = {
    "stt": "row_no",
    "ma": "ticker",
    "ten cong ty": "company",
    "san": "exchange",
}

# Header markers: scope words, the quarter marker and the year marker.
SCOPE_CONSOLIDATED = "Hợp nhất"
SCOPE_SEPARATE = "Riêng lẻ"
QUARTER_MARKER = "Quý:"
YEAR_MARKER = "Năm:"

# Upper-cased, accented keywords that mark a flow indicator (revenue, profit,
# depreciation, cost, tax, interest, loss, cash flow, dividend); every other
# indicator is a stock and is carried forward across years.
FLOW_KEYWORDS: list[str] = [
    "DOANH THU", "LỢI NHUẬN", "KHẤU HAO", "CHI PHÍ", "THUẾ", "LÃI", "LỖ", "DÒNG TIỀN", "CỔ TỨC",
]

EXCHANGES: list[str] = ["HNX", "HOSE"]
# Exchange aliases folded after trimming and upper-casing.
EXCHANGE_ALIASES: dict[str, str] = {"HSX": "HOSE"}

FEATURES: list[str] = ["cr", "ros", "ds", "tat", "size"]
MODEL_FEATURES: list[str] = FEATURES + ["is_hnx"]
LABEL = "target"
LOW_RETURN_CUTOFF = 0.05

HEADER_SEARCH_ROWS = 30
TRAIN_CUTOFF = 2023
TEST_YEAR = 2024
WINSOR_FEATURES: list[str] = ["ros", "tat"]
WINSOR_QUANTILES = (0.01, 0.99)
LOG_CANDIDATES: list[str] = ["cr", "tat"]

FOLDS = 5
SEED = 42
F_BETA = 2.0
DEFAULT_CUT = 0.5
# Threshold tuning grid: 0.10 to 0.90 by 0.02, built as (10 + 2i) / 100.
TUNING_CUTS: list[float] = [(10 + 2 * i) / 100.0 for i in range(41)]
# Threshold report grid: 0.00 to 1.00 by 0.01, built as i / 100.
REPORT_CUTS: list[float] = [i / 100.0 for i in range(101)]
ALTMAN_CUTOFF = 1.81
