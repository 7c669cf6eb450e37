-- needs: featured
-- Stock values supplied by the forward fill, and values still missing, per indicator and year.
SELECT indicator, year, count(*) FILTER (WHERE num IS NULL AND filled IS NOT NULL) AS filled,
       count(*) FILTER (WHERE filled IS NULL) AS still_null
FROM (
  SELECT g.indicator, g.year, l.num,
         last_value(l.num IGNORE NULLS) OVER (PARTITION BY g.ticker, g.indicator ORDER BY g.year
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM (SELECT n.ticker, n.exchange, n.year, s.indicator FROM nonsparse n, stock_ind s) g
  LEFT JOIN full_long l ON l.ticker = g.ticker AND l.exchange = g.exchange AND l.year = g.year
                        AND l.indicator = g.indicator
)
GROUP BY indicator, year
