-- needs: bundle
-- Altman Z proxy and risk probability of every test row.
SELECT ticker, year, wc_proxy, ebit_proxy, equity_proxy, sales_to_assets, z, score,
       CAST(CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted, CAST(target AS INTEGER) AS actual
FROM altman_scored
