-- Ticker-year keys under more than one exchange.
SELECT ticker, year, count(*) AS rows FROM core_panel GROUP BY ticker, year HAVING count(*) > 1
