-- needs: featured
-- Descriptive statistics per feature and year, and over all years.
WITH lf AS (UNPIVOT (SELECT year, cr, ros, ds, tat, size FROM featured) ON cr, ros, ds, tat, size
            INTO NAME feature VALUE value),
both_years AS (SELECT feature, year, value FROM lf UNION ALL SELECT feature, NULL, value FROM lf)
SELECT feature, year, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max,
       CASE WHEN count(value) > 2 AND stddev_pop(value) > 0 THEN skewness(value) END AS skew,
       CASE WHEN count(value) > 3 AND stddev_pop(value) > 0 THEN kurtosis(value) END AS kurtosis
FROM both_years GROUP BY feature, year
