-- Firm size per exchange on panel rows with assets.
SELECT exchange, count(*) AS rows, count(DISTINCT ticker) AS firms, min(year) AS first_year, max(year) AS last_year,
       avg(total_assets) / 1e9 AS mean_assets_bn, quantile_cont(total_assets / 1e9, 0.5) AS median_assets_bn,
       avg(net_revenue) / 1e9 AS mean_revenue_bn, quantile_cont(net_revenue / 1e9, 0.5) AS median_revenue_bn,
       avg(CASE WHEN total_assets > 0 THEN ln(total_assets) END) AS mean_log_assets
FROM core_panel WHERE total_assets IS NOT NULL GROUP BY exchange
