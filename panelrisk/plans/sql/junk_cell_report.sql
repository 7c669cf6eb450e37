-- Non-blank value cells that are not decimal text, per file and text.
SELECT file_id, value, count(*) AS cells
FROM (SELECT DISTINCT file_id, row_idx, col_idx, value FROM value_cells)
WHERE value IS NOT NULL AND value <> '' AND NOT regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
GROUP BY file_id, value
