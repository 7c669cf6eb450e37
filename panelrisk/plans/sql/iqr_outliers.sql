-- needs: featured
-- Values outside the 1.5 IQR fences per feature.
WITH lf AS (UNPIVOT (SELECT cr, ros, ds, tat, size FROM featured) ON cr, ros, ds, tat, size
            INTO NAME feature VALUE value),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, count(*) AS n
      FROM lf GROUP BY feature)
SELECT q.feature, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers,
       100.0 * count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) / any_value(n)
         AS pct_outliers
FROM q JOIN lf ON lf.feature = q.feature GROUP BY q.feature, q1, q3
