-- needs: bundle
-- Test rows with firm metadata and the Altman prediction at 0.5.
SELECT u.ticker, u.year, u.exchange, u.is_finance, u.ros_next, CAST(a.target AS INTEGER) AS actual_target,
       CAST(CASE WHEN a.score >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted_target,
       a.score AS score_positive_class, 0.5 AS threshold_used
FROM unscaled u JOIN altman_scored a ON a.ticker = u.ticker AND a.year = u.year WHERE u.split = 'test'
