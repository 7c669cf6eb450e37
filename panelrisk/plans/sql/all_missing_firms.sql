-- Distinct firms with a kept row whose value cells are all blank or missing.
SELECT DISTINCT k.ticker, k.exchange, k.company
FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM value_cells v WHERE v.file_id = k.file_id AND v.row_idx = k.row_idx
                  AND v.value IS NOT NULL AND v.value <> '')
