-- needs: featured
-- Rows with more than half of the indicators missing.
SELECT ticker, exchange, year, CAST(missing AS INTEGER) AS missing
FROM clean_panel WHERE missing > (SELECT k FROM k_ind) // 2
