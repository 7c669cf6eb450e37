-- Core indicators of the uncleaned panel in billions, with flags.
WITH b AS (SELECT total_assets / 1e9 AS total_assets, current_assets / 1e9 AS current_assets,
                  current_liabilities / 1e9 AS current_liabilities, total_liabilities / 1e9 AS total_liabilities,
                  net_revenue / 1e9 AS net_revenue, pretax_profit / 1e9 AS pretax_profit FROM core_panel),
lf AS (SELECT 'total_assets' AS indicator, total_assets AS value FROM b
       UNION ALL SELECT 'current_assets', current_assets FROM b
       UNION ALL SELECT 'current_liabilities', current_liabilities FROM b
       UNION ALL SELECT 'total_liabilities', total_liabilities FROM b
       UNION ALL SELECT 'net_revenue', net_revenue FROM b
       UNION ALL SELECT 'pretax_profit', pretax_profit FROM b),
s AS (SELECT indicator, count(value) AS observed, count(*) FILTER (WHERE value IS NULL) AS missing,
             100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) AS pct_missing, avg(value) AS mean,
             quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std, min(value) AS min, max(value) AS max,
             CASE WHEN stddev_pop(value) = 0 THEN 0.0 WHEN count(value) > 2 THEN skewness(value) END AS skew
      FROM lf GROUP BY indicator)
SELECT *, CASE WHEN indicator = 'pretax_profit' AND pct_missing > 10 THEN 'high_missing'
               WHEN indicator = 'net_revenue' AND min < 0 THEN 'negative' END AS flag
FROM s
