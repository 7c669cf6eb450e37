-- needs: bundle
-- Rows and positive share per split and year.
SELECT split, year, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS positives,
       count(*) FILTER (WHERE target = 1) / count(*) AS positive_rate
FROM unscaled GROUP BY split, year
