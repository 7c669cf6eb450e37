-- needs: featured
-- Featured rows by year, label, exchange and finance flag.
SELECT 'year' AS dimension, CAST(year AS VARCHAR) AS value, count(*) AS rows FROM featured GROUP BY 2
UNION ALL SELECT 'target', CAST(target AS VARCHAR), count(*) FROM featured GROUP BY 2
UNION ALL SELECT 'exchange', exchange, count(*) FROM featured GROUP BY 2
UNION ALL SELECT 'is_finance', CAST(is_finance AS VARCHAR), count(*) FROM featured GROUP BY 2
