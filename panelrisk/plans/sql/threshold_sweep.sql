-- needs: bundle
-- Metrics at cuts i/100, i = 0..100.
WITH cuts AS (SELECT i / 100.0 AS cut FROM range(0, 101) t(i)),
c AS (SELECT cut, count(*) FILTER (WHERE score >= cut AND label = 1) AS tp, count(*) FILTER (WHERE score >= cut AND label <> 1) AS fp,
             count(*) FILTER (WHERE score < cut AND label = 1) AS fn, count(*) FILTER (WHERE score < cut AND label <> 1) AS tn
      FROM cuts, scores GROUP BY cut)
SELECT cut, coalesce((tp + tn) / nullif(CAST(tp + fp + fn + tn AS DOUBLE), 0), 0) AS accuracy,
       coalesce(tp / nullif(CAST(tp + fp AS DOUBLE), 0), 0) AS precision,
       coalesce(tp / nullif(CAST(tp + fn AS DOUBLE), 0), 0) AS recall,
       coalesce(5.0 * tp / nullif(5.0 * tp + 4.0 * fn + fp, 0), 0) AS f2,
       tn / nullif(CAST(tn + fp AS DOUBLE), 0) AS specificity
FROM c
