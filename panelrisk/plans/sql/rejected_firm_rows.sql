-- Rows below the header holding a cell that fail the firm-row rule.
SELECT file_id, row_idx, ticker, exchange,
       CASE WHEN ticker IS NULL OR ticker = '' OR upper(ticker) = 'NAN' THEN 'no_ticker' ELSE 'wrong_exchange' END AS reason
FROM (
  SELECT r.file_id, r.row_idx, f.ticker, f.exchange, f.expected_exchange
  FROM (SELECT DISTINCT c.file_id, c.row_idx FROM sheet_cells c JOIN header_pos p ON c.file_id = p.file_id
        WHERE c.sheet_idx = 0 AND c.row_idx > p.header_row AND c.value IS NOT NULL) r
  LEFT JOIN firm_rows f ON r.file_id = f.file_id AND r.row_idx = f.row_idx
) x
WHERE NOT (ticker IS NOT NULL AND ticker <> '' AND upper(ticker) <> 'NAN'
           AND exchange IS NOT NULL AND exchange IS NOT DISTINCT FROM
               (SELECT expected_exchange FROM files WHERE files.file_id = x.file_id))
