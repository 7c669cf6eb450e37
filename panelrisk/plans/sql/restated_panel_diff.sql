-- Per file name with re-uploads: cells in which the whole panel and one without them differ.
WITH uploads AS (
  SELECT file_id, file_name, count(*) OVER (PARTITION BY file_name) AS uploads,
         row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at ASC NULLS FIRST, file_id) AS nth
  FROM export_files
),
names AS (SELECT DISTINCT file_name, uploads FROM uploads WHERE uploads > 1),
found AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END AS num
  FROM value_cells
  WHERE value <> '' AND indicator IN ('A. TỔNG TÀI SẢN', 'I. TÀI SẢN NGẮN HẠN', '1. Nợ ngắn hạn', 'I. TỔNG NỢ PHẢI TRẢ', '3. Doanh thu thuần', '1. Lợi nhuận trước thuế (GT)')
),
whole AS (
  SELECT ticker, exchange, year, indicator, num
  FROM found
  QUALIFY row_number() OVER (PARTITION BY ticker, exchange, year, indicator
                             ORDER BY uploaded_at DESC NULLS LAST, file_id DESC, col_idx, row_idx) = 1
),
without AS (
  SELECT n.file_name, f.ticker, f.exchange, f.year, f.indicator, f.num
  FROM names n CROSS JOIN found f JOIN uploads u ON u.file_id = f.file_id
  WHERE u.file_name <> n.file_name OR u.nth = 1
  QUALIFY row_number() OVER (PARTITION BY n.file_name, f.ticker, f.exchange, f.year, f.indicator
                             ORDER BY f.uploaded_at DESC NULLS LAST, f.file_id DESC, f.col_idx, f.row_idx) = 1
)
SELECT n.file_name, n.uploads, count(*) FILTER (WHERE w.num IS DISTINCT FROM o.num) AS changed_cells
FROM names n CROSS JOIN whole w
LEFT JOIN without o ON o.file_name = n.file_name AND o.ticker = w.ticker AND o.exchange = w.exchange
  AND o.year = w.year AND o.indicator = w.indicator
GROUP BY n.file_name, n.uploads
