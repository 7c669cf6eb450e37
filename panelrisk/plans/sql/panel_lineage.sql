-- The cell behind every value of the panel, and the number of cells it was chosen from.
WITH once AS (
  SELECT DISTINCT file_id, row_idx, col_idx, ticker, exchange, year, scope, value, uploaded_at,
         CASE indicator
           WHEN 'A. TỔNG TÀI SẢN' THEN 'total_assets'
           WHEN 'I. TÀI SẢN NGẮN HẠN' THEN 'current_assets'
           WHEN '1. Nợ ngắn hạn' THEN 'current_liabilities'
           WHEN 'I. TỔNG NỢ PHẢI TRẢ' THEN 'total_liabilities'
           WHEN '3. Doanh thu thuần' THEN 'net_revenue'
           WHEN '1. Lợi nhuận trước thuế (GT)' THEN 'pretax_profit' END AS indicator
  FROM value_cells
  WHERE value IS NOT NULL AND value <> ''
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY ticker, exchange, year, indicator) AS candidates,
         row_number() OVER (PARTITION BY ticker, exchange, year, indicator
                            ORDER BY uploaded_at DESC NULLS LAST, file_id DESC, col_idx, row_idx) AS rn
  FROM once
  WHERE indicator IS NOT NULL
)
SELECT ticker, exchange, year, indicator,
       CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END AS value,
       value AS raw_value, file_id, row_idx, col_idx, scope, candidates
FROM ranked
WHERE rn = 1
