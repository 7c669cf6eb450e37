-- needs: featured
-- Label mix per exchange with absent cells as zero.
WITH c AS (SELECT CASE WHEN upper(trim(exchange)) = 'HSX' THEN 'HOSE' ELSE upper(trim(exchange)) END AS exchange, target
           FROM supervised WHERE target IN (0, 1)),
c2 AS (SELECT * FROM c WHERE exchange IN ('HNX', 'HOSE')),
grid AS (SELECT e.exchange, t.target FROM (SELECT unnest(['HNX', 'HOSE']) AS exchange) e,
         (SELECT unnest([0, 1]) AS target) t),
cnt AS (SELECT exchange, target, count(*) AS rows FROM c2 GROUP BY exchange, target)
SELECT g.exchange, CAST(g.target AS INTEGER) AS target, coalesce(cnt.rows, 0) AS rows,
       coalesce(coalesce(cnt.rows, 0) / nullif(sum(coalesce(cnt.rows, 0)) OVER (PARTITION BY g.exchange), 0), 0) AS share
FROM grid g LEFT JOIN cnt ON cnt.exchange = g.exchange AND cnt.target = g.target
