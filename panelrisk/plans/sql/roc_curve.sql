-- needs: bundle
-- ROC points from (0, 0) by descending distinct score, dropping points collinear with both neighbours.
WITH d AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
           FROM scores GROUP BY score),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM d),
cum AS (SELECT score AS threshold, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
               row_number() OVER (ORDER BY score DESC) AS idx FROM d),
seq AS (SELECT CAST('inf' AS DOUBLE) AS threshold, 0 AS tp, 0 AS fp, 0 AS idx UNION ALL SELECT * FROM cum),
nb AS (SELECT *, lag(tp) OVER w AS tp_p, lag(fp) OVER w AS fp_p, lead(tp) OVER w AS tp_n, lead(fp) OVER w AS fp_n
       FROM seq WINDOW w AS (ORDER BY idx)),
kept AS (SELECT * FROM nb WHERE tp_p IS NULL OR tp_n IS NULL
                           OR (fp - fp_p) * (tp_n - tp) - (tp - tp_p) * (fp_n - fp) <> 0)
SELECT CAST(row_number() OVER (ORDER BY idx) - 1 AS INTEGER) AS step, threshold, fp / CAST(n AS DOUBLE) AS fpr,
       tp / CAST(p AS DOUBLE) AS tpr
FROM kept, tot WHERE p > 0 AND n > 0
