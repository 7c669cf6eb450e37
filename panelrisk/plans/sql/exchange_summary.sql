-- needs: featured
-- Per exchange and feature: rows, percent at risk, mean and sample std.
WITH c AS (SELECT CASE WHEN upper(trim(exchange)) = 'HSX' THEN 'HOSE' ELSE upper(trim(exchange)) END AS exchange,
                  target, cr, ros, ds, tat, size FROM supervised WHERE target IN (0, 1)),
lf AS (UNPIVOT (SELECT * FROM c WHERE exchange IN ('HNX', 'HOSE')) ON cr, ros, ds, tat, size
       INTO NAME feature VALUE value)
SELECT exchange, feature, count(*) AS rows, 100.0 * avg(CASE WHEN target = 1 THEN 1.0 ELSE 0.0 END) AS pct_positive,
       avg(value) AS mean, stddev_samp(value) AS std
FROM lf GROUP BY exchange, feature
