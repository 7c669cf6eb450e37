-- needs: bundle
-- Balanced class weights and the boosting positive weight on train.
WITH c AS (SELECT target, count(*) AS rows FROM unscaled WHERE split = 'train' GROUP BY target),
t AS (SELECT sum(rows) AS n, sum(rows) FILTER (WHERE target = 1) AS pos, sum(rows) FILTER (WHERE target = 0) AS neg FROM c)
SELECT CAST(g.target AS INTEGER) AS target, coalesce(c.rows, 0) AS rows, t.n / (2.0 * c.rows) AS balanced,
       CASE WHEN g.target = 1 THEN CASE WHEN coalesce(t.pos, 0) = 0 THEN 1.0 ELSE greatest(coalesce(t.neg, 0) / t.pos, 1.0) END
            ELSE 1.0 END AS boost
FROM (SELECT unnest([0, 1]) AS target) g LEFT JOIN c ON c.target = g.target, t
