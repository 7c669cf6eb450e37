-- Raw firm rows, panel rows and tickers, years and all-missing firms, per exchange and overall.
SELECT e.exchange, coalesce(r.raw_rows, 0) AS raw_rows, coalesce(r.raw_tickers, 0) AS raw_tickers, coalesce(p.panel_rows, 0) AS panel_rows,
       coalesce(p.panel_tickers, 0) AS panel_tickers, coalesce(p.years, []) AS years, coalesce(m.all_missing, 0) AS all_missing
FROM (SELECT unnest(['HNX', 'HOSE', NULL]) AS exchange) e
LEFT JOIN (SELECT exchange, count(*) AS raw_rows, count(DISTINCT ticker) AS raw_tickers FROM kept GROUP BY ROLLUP (exchange)) r
  ON r.exchange IS NOT DISTINCT FROM e.exchange
LEFT JOIN (SELECT exchange, count(*) AS panel_rows, count(DISTINCT ticker) AS panel_tickers,
                  list_sort(list(DISTINCT year)) AS years FROM core_panel GROUP BY ROLLUP (exchange)) p
  ON p.exchange IS NOT DISTINCT FROM e.exchange
LEFT JOIN (SELECT exchange, count(*) AS all_missing FROM (
             SELECT DISTINCT k.ticker, k.exchange, k.company FROM kept k
             WHERE NOT EXISTS (SELECT 1 FROM value_cells v WHERE v.file_id = k.file_id AND v.row_idx = k.row_idx
                               AND v.value IS NOT NULL AND v.value <> '')) GROUP BY ROLLUP (exchange)) m
  ON m.exchange IS NOT DISTINCT FROM e.exchange
