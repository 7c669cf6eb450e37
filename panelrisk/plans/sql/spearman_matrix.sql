-- needs: featured
-- Spearman rho: Pearson r of average ranks.
WITH c AS (SELECT * FROM supervised WHERE target IN (0, 1)),
lf AS (UNPIVOT (SELECT ticker, year, cr, ros, ds, tat, size FROM c) ON cr, ros, ds, tat, size
       INTO NAME feature VALUE value),
rk AS (SELECT ticker, year, feature,
              (rank() OVER (PARTITION BY feature ORDER BY value)
               + count(*) OVER (PARTITION BY feature, value) - 1 + rank() OVER (PARTITION BY feature ORDER BY value)) / 2.0
               AS value
       FROM lf),
f AS (SELECT unnest(['cr', 'ros', 'ds', 'tat', 'size']) AS a),
pairs AS (SELECT a.a AS feature_a, b.a AS feature_b FROM f a, f b)
SELECT p.feature_a, p.feature_b,
       CASE WHEN stddev_samp(x.value) * stddev_samp(y.value) <> 0
            THEN covar_samp(x.value, y.value) / (stddev_samp(x.value) * stddev_samp(y.value)) END AS rho
FROM pairs p
JOIN rk x ON x.feature = p.feature_a
JOIN rk y ON y.feature = p.feature_b AND y.ticker = x.ticker AND y.year = x.year
GROUP BY p.feature_a, p.feature_b
