-- Firm-year panel of the six core indicators.
SELECT ticker, exchange, year, total_assets, current_assets, current_liabilities,
       total_liabilities, net_revenue, pretax_profit
FROM core_panel
