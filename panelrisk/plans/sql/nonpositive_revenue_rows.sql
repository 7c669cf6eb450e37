-- needs: featured
-- Rows passing the missing-value rules with revenue zero or below.
SELECT ticker, exchange, year, net_revenue FROM missing_stage WHERE net_revenue <= 0
