-- needs: bundle
-- Best cut of (10 + 2i)/100 by F2, recall, precision, then lowest cut.
WITH cuts AS (SELECT (10 + 2 * i) / 100.0 AS cut FROM range(0, 41) t(i)),
c AS (SELECT cut, count(*) FILTER (WHERE score >= cut AND label = 1) AS tp, count(*) FILTER (WHERE score >= cut AND label <> 1) AS fp,
             count(*) FILTER (WHERE score < cut AND label = 1) AS fn
      FROM cuts, scores GROUP BY cut),
m AS (SELECT cut, coalesce(5.0 * tp / nullif(5.0 * tp + 4.0 * fn + fp, 0), 0) AS f2,
             coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS recall,
             coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS precision FROM c)
SELECT cut, f2, recall, precision FROM m ORDER BY f2 DESC, recall DESC, precision DESC, cut ASC LIMIT 1
