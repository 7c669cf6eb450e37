-- Every value-column cell of every kept firm row, missing cells as null.
SELECT k.file_id, k.row_idx, h.col_idx, k.ticker, k.exchange, h.year, h.indicator, h.scope, s.value
FROM kept k
JOIN headers h ON h.file_id = k.file_id AND h.role = 'value'
LEFT JOIN (SELECT file_id, row_idx, col_idx, max(value) AS value FROM sheet_cells WHERE sheet_idx = 0
           GROUP BY file_id, row_idx, col_idx) s
  ON s.file_id = k.file_id AND s.row_idx = k.row_idx AND s.col_idx = h.col_idx
