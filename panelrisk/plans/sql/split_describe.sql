-- needs: bundle
-- Descriptive statistics of the six unscaled inputs per split.
WITH lf AS (UNPIVOT (SELECT split, cr, ros, ds, tat, size, CAST(is_hnx AS DOUBLE) AS is_hnx FROM unscaled)
            ON cr, ros, ds, tat, size, is_hnx INTO NAME feature VALUE value)
SELECT split, feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max, CASE WHEN count(value) > 2 AND stddev_pop(value) > 0 THEN skewness(value) END AS skew
FROM lf GROUP BY split, feature
