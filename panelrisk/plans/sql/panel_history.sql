-- Every version of each panel value: the panel is taken anew at each upload time.
WITH once AS (
  SELECT ticker, exchange, year, file_id, col_idx, row_idx, value, uploaded_at,
         CASE indicator
           WHEN 'A. TỔNG TÀI SẢN' THEN 'total_assets'
           WHEN 'I. TÀI SẢN NGẮN HẠN' THEN 'current_assets'
           WHEN '1. Nợ ngắn hạn' THEN 'current_liabilities'
           WHEN 'I. TỔNG NỢ PHẢI TRẢ' THEN 'total_liabilities'
           WHEN '3. Doanh thu thuần' THEN 'net_revenue'
           WHEN '1. Lợi nhuận trước thuế (GT)' THEN 'pretax_profit' END AS indicator
  FROM value_cells WHERE value IS NOT NULL AND value <> ''),
moments AS (SELECT DISTINCT ticker, exchange, year, indicator, uploaded_at AS moment FROM once WHERE indicator IS NOT NULL),
known AS (
  SELECT m.*, o.value, row_number() OVER (PARTITION BY m.ticker, m.exchange, m.year, m.indicator, m.moment
                                          ORDER BY o.uploaded_at DESC NULLS LAST, o.file_id DESC, o.col_idx, o.row_idx) AS rn
  FROM moments m JOIN once o USING (ticker, exchange, year, indicator)
  WHERE o.uploaded_at IS NULL OR o.uploaded_at <= m.moment),
values_then AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END AS num FROM known WHERE rn = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR num IS DISTINCT FROM lag(num) OVER w AS is_new FROM values_then
  WINDOW w AS (PARTITION BY ticker, exchange, year, indicator ORDER BY moment NULLS FIRST))
SELECT ticker, exchange, year, indicator, CAST(row_number() OVER w AS INTEGER) AS version, num AS value, moment AS valid_from, lead(moment) OVER w AS valid_to
FROM marked WHERE is_new
WINDOW w AS (PARTITION BY ticker, exchange, year, indicator ORDER BY moment NULLS FIRST)
