-- Shared steps of the statement ingest, DuckDB dialect: normalised export register,
-- header rows, header cells with roles, firm rows and the non-blank value cells.
files AS (
  SELECT file_id, file_name, uploaded_at,
         CASE WHEN upper(trim(expected_exchange)) = 'HSX' THEN 'HOSE'
              ELSE upper(trim(expected_exchange)) END AS expected_exchange
  FROM export_files
),
top_cells AS (
  SELECT file_id, row_idx,
         lower(strip_accents(replace(replace(trim(regexp_replace(value, '\s+', ' ', 'g')), 'Đ', 'd'), 'đ', 'd'))) AS m
  FROM sheet_cells
  WHERE sheet_idx = 0 AND row_idx < 30 AND value IS NOT NULL
),
header_pos AS (
  SELECT file_id, min(row_idx) AS header_row
  FROM (SELECT file_id, row_idx FROM top_cells
        WHERE m IN ('stt', 'ma', 'ten cong ty', 'san')
        GROUP BY file_id, row_idx HAVING count(DISTINCT m) = 4)
  GROUP BY file_id
),
header_raw AS (
  SELECT c.file_id, p.header_row, c.col_idx, max(c.value) AS header_text
  FROM sheet_cells c JOIN header_pos p ON c.file_id = p.file_id AND c.row_idx = p.header_row
  WHERE c.sheet_idx = 0
  GROUP BY c.file_id, p.header_row, c.col_idx
),
header_txt AS (
  SELECT *, trim(regexp_replace(header_text, '\s+', ' ', 'g')) AS txt,
         coalesce(lower(strip_accents(replace(replace(trim(regexp_replace(header_text, '\s+', ' ', 'g')), 'Đ', 'd'), 'đ', 'd'))), '') AS m
  FROM header_raw
),
headers AS (
  SELECT h.file_id, h.header_row, h.col_idx, h.header_text,
         CASE WHEN m IN ('stt', 'ma', 'ten cong ty', 'san') THEN 'id'
              WHEN regexp_matches(txt, 'Năm:\s*[0-9]{4}') THEN 'value' ELSE 'ignored' END AS role,
         CASE m WHEN 'stt' THEN 'row_no' WHEN 'ma' THEN 'ticker'
                WHEN 'ten cong ty' THEN 'company' WHEN 'san' THEN 'exchange' END AS std_name,
         CASE WHEN m NOT IN ('stt', 'ma', 'ten cong ty', 'san') AND regexp_matches(txt, 'Năm:\s*[0-9]{4}') THEN
           CASE WHEN position(' Hợp nhất ' IN txt) > 0 THEN split_part(txt, ' Hợp nhất ', 1)
                WHEN position(' Riêng lẻ ' IN txt) > 0 THEN split_part(txt, ' Riêng lẻ ', 1)
                WHEN position(' Quý:' IN txt) > 0 THEN split_part(txt, ' Quý:', 1)
                WHEN position(' Năm:' IN txt) > 0 THEN split_part(txt, ' Năm:', 1)
                ELSE txt END END AS indicator,
         CASE WHEN m NOT IN ('stt', 'ma', 'ten cong ty', 'san') THEN
           TRY_CAST(regexp_extract(txt, 'Năm:\s*([0-9]{4})', 1) AS INTEGER) END AS year,
         CASE WHEN m NOT IN ('stt', 'ma', 'ten cong ty', 'san') AND regexp_matches(txt, 'Năm:\s*[0-9]{4}') THEN
           CASE WHEN position('Hợp nhất' IN txt) > 0 AND (position('Riêng lẻ' IN txt) = 0 OR position('Hợp nhất' IN txt) < position('Riêng lẻ' IN txt)) THEN 'Hợp nhất'
                WHEN position('Riêng lẻ' IN txt) > 0 THEN 'Riêng lẻ' END END AS scope,
         f.file_name, f.expected_exchange, f.uploaded_at
  FROM header_txt h LEFT JOIN files f ON h.file_id = f.file_id
),
firm_raw AS (
  SELECT c.file_id, c.row_idx,
         arg_max(c.value, c.col_idx) FILTER (WHERE h.std_name = 'ticker') AS raw_ticker,
         arg_max(c.value, c.col_idx) FILTER (WHERE h.std_name = 'exchange') AS raw_exchange,
         arg_max(c.value, c.col_idx) FILTER (WHERE h.std_name = 'company') AS raw_company,
         bool_or(h.std_name = 'ticker') AS has_ticker,
         bool_or(h.std_name = 'exchange') AS has_exchange,
         bool_or(h.std_name = 'company') AS has_company,
         any_value(h.expected_exchange) AS expected_exchange
  FROM sheet_cells c JOIN headers h ON c.file_id = h.file_id AND c.col_idx = h.col_idx
  WHERE c.sheet_idx = 0 AND c.row_idx > h.header_row AND h.role = 'id'
  GROUP BY c.file_id, c.row_idx
),
firm_rows AS (
  SELECT file_id, row_idx, expected_exchange,
         CASE WHEN has_ticker THEN trim(regexp_replace(raw_ticker, '\s+', ' ', 'g')) END AS ticker,
         CASE WHEN has_exchange THEN
           CASE WHEN upper(trim(raw_exchange)) = 'HSX' THEN 'HOSE' ELSE upper(trim(raw_exchange)) END END AS exchange,
         CASE WHEN has_company THEN trim(raw_company) END AS company
  FROM firm_raw
),
kept AS (
  SELECT * FROM firm_rows
  WHERE ticker IS NOT NULL AND ticker <> '' AND upper(ticker) <> 'NAN'
    AND exchange IS NOT DISTINCT FROM expected_exchange AND exchange IS NOT NULL
),
value_cells AS (
  SELECT c.file_id, c.row_idx, c.col_idx, k.ticker, k.exchange, h.year, h.indicator, h.scope,
         c.value, h.uploaded_at
  FROM sheet_cells c
  JOIN headers h ON c.file_id = h.file_id AND c.col_idx = h.col_idx AND h.role = 'value'
  JOIN kept k ON c.file_id = k.file_id AND c.row_idx = k.row_idx
  WHERE c.sheet_idx = 0 AND c.row_idx > h.header_row
),
picked AS (
  SELECT ticker, exchange, year, indicator, value,
         row_number() OVER (PARTITION BY ticker, exchange, year, indicator
                            ORDER BY uploaded_at DESC NULLS LAST, file_id DESC, col_idx, row_idx) AS rn
  FROM value_cells
  WHERE value IS NOT NULL AND value <> ''
),
core_panel AS (
  SELECT ticker, exchange, year,
    max(CASE WHEN rn = 1 AND indicator = 'A. TỔNG TÀI SẢN' THEN num END) AS total_assets,
    max(CASE WHEN rn = 1 AND indicator = 'I. TÀI SẢN NGẮN HẠN' THEN num END) AS current_assets,
    max(CASE WHEN rn = 1 AND indicator = '1. Nợ ngắn hạn' THEN num END) AS current_liabilities,
    max(CASE WHEN rn = 1 AND indicator = 'I. TỔNG NỢ PHẢI TRẢ' THEN num END) AS total_liabilities,
    max(CASE WHEN rn = 1 AND indicator = '3. Doanh thu thuần' THEN num END) AS net_revenue,
    max(CASE WHEN rn = 1 AND indicator = '1. Lợi nhuận trước thuế (GT)' THEN num END) AS pretax_profit
  FROM (SELECT *, CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                       THEN CAST(value AS DOUBLE) END AS num FROM picked)
  GROUP BY ticker, exchange, year
)
