-- Featured-table steps, DuckDB dialect, on top of statement_base: quarantine, sparse rows,
-- forward fill of stocks, core and revenue rules, ratios, next-year label.
full_long AS (
  SELECT ticker, exchange, year, indicator,
         CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END AS num
  FROM picked WHERE rn = 1
),
k_ind AS (SELECT count(DISTINCT indicator) AS k FROM headers WHERE role = 'value'),
stock_ind AS (
  SELECT DISTINCT indicator FROM headers
  WHERE role = 'value'
    AND NOT regexp_matches(upper(indicator), 'DOANH THU|LỢI NHUẬN|KHẤU HAO|CHI PHÍ|THUẾ|LÃI|LỖ|DÒNG TIỀN|CỔ TỨC')
),
panel_rows AS (SELECT ticker, exchange, year, count(num) AS present FROM full_long GROUP BY ticker, exchange, year),
q_panel AS (
  SELECT c.*, (SELECT k FROM k_ind) - p.present AS missing,
         count(*) OVER (PARTITION BY c.ticker, c.year) AS dup_rows
  FROM core_panel c JOIN panel_rows p ON c.ticker = p.ticker AND c.exchange = p.exchange AND c.year = p.year
),
clean_panel AS (SELECT * FROM q_panel WHERE dup_rows = 1),
nonsparse AS (SELECT * FROM clean_panel WHERE missing <= (SELECT k FROM k_ind) // 2),
filled AS (
  SELECT ticker, exchange, year, net_revenue, pretax_profit,
         last_value(total_assets IGNORE NULLS) OVER w AS total_assets,
         last_value(current_assets IGNORE NULLS) OVER w AS current_assets,
         last_value(current_liabilities IGNORE NULLS) OVER w AS current_liabilities,
         last_value(total_liabilities IGNORE NULLS) OVER w AS total_liabilities
  FROM nonsparse
  WINDOW w AS (PARTITION BY ticker ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
missing_stage AS (
  SELECT * FROM filled
  WHERE total_assets IS NOT NULL AND current_assets IS NOT NULL AND current_liabilities IS NOT NULL
    AND total_liabilities IS NOT NULL AND net_revenue IS NOT NULL AND pretax_profit IS NOT NULL
),
invalid_stage AS (SELECT * FROM missing_stage WHERE net_revenue > 0),
with_ratios AS (
  SELECT ticker, exchange, year,
         CASE WHEN current_liabilities <> 0 THEN current_assets / current_liabilities END AS cr,
         CASE WHEN net_revenue <> 0 THEN pretax_profit / net_revenue END AS ros,
         CASE WHEN net_revenue <> 0 THEN total_liabilities / net_revenue END AS ds,
         CASE WHEN total_assets <> 0 THEN net_revenue / total_assets END AS tat,
         CASE WHEN total_assets > 0 THEN ln(total_assets) END AS size
  FROM invalid_stage
),
labelled AS (
  SELECT *, CASE WHEN lead(year) OVER w = year + 1 THEN lead(ros) OVER w END AS ros_next,
         lead(year) OVER w AS next_year
  FROM with_ratios WINDOW w AS (PARTITION BY ticker ORDER BY year)
),
featured AS (
  SELECT ticker, exchange, year,
         ticker IN (SELECT trim(ticker) FROM finance_tickers) AS is_finance,
         cr, ros, ds, tat, size, ros_next,
         CAST(CASE WHEN ros_next < 0.05 THEN 1 WHEN ros_next >= 0.05 THEN 0 END AS INTEGER) AS target
  FROM labelled
  WHERE cr IS NOT NULL AND ros IS NOT NULL AND ds IS NOT NULL AND tat IS NOT NULL AND size IS NOT NULL
),
supervised AS (SELECT * FROM featured WHERE ros_next IS NOT NULL AND target IS NOT NULL)
