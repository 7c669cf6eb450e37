-- needs: bundle
-- Precision and recall at each distinct score, plus the end point.
WITH d AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
           FROM scores GROUP BY score),
cum AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
               sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM d)
SELECT score AS threshold, tp / CAST(tp + fp AS DOUBLE) AS precision, tp / CAST(p AS DOUBLE) AS recall
FROM cum WHERE p > 0 AND n > 0
UNION ALL SELECT NULL, 1.0, 0.0 FROM (SELECT sum(pos) AS p, sum(neg) AS n FROM d) WHERE p > 0 AND n > 0
