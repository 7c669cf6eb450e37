-- needs: featured
-- Survival of spells below 5% return on sales, per exchange and overall.
WITH f AS (SELECT ticker, year, exchange, coalesce(ros < 0.05, false) AS low FROM featured),
spells AS (
  SELECT a.ticker, a.year AS first_year, a.exchange,
         (SELECT min(b.year) FROM (SELECT year + 1 AS year FROM f WHERE ticker = a.ticker AND low) b
          WHERE b.year > a.year AND NOT EXISTS (SELECT 1 FROM f c WHERE c.ticker = a.ticker AND c.year = b.year AND c.low)) AS end_year
  FROM f a JOIN f p ON p.ticker = a.ticker AND p.year = a.year - 1 AND NOT p.low
  WHERE a.low
),
done AS (SELECT s.*, end_year - first_year AS length,
                EXISTS (SELECT 1 FROM f n WHERE n.ticker = s.ticker AND n.year = s.end_year) AS recovered FROM spells s),
both_ways AS (SELECT exchange, length, recovered FROM done UNION ALL SELECT NULL, length, recovered FROM done),
grid AS (SELECT exchange, unnest(range(1, longest + 1)) AS years FROM (SELECT exchange, max(length) AS longest FROM both_ways GROUP BY exchange)),
counted AS (
  SELECT g.exchange, g.years, count(*) FILTER (b.length >= g.years) AS at_risk,
         count(*) FILTER (b.length = g.years AND b.recovered) AS recovered, count(*) FILTER (b.length = g.years AND NOT b.recovered) AS censored
  FROM grid g JOIN both_ways b ON b.exchange IS NOT DISTINCT FROM g.exchange GROUP BY g.exchange, g.years)
SELECT exchange, CAST(years AS INTEGER) AS years, at_risk, recovered, censored,
       product(1 - recovered / at_risk) OVER (PARTITION BY exchange ORDER BY years) AS still_low
FROM counted
