-- Model bundle steps, DuckDB dialect, on top of featured_base: finance rows out, the last
-- labelled year as test, winsorize and conditional log fitted on train, Altman scores.
sup_nf AS (SELECT * FROM supervised WHERE NOT coalesce(is_finance, false)),
split_years AS (SELECT max(year) - 1 AS cutoff, max(year) AS test_year FROM sup_nf),
model_rows AS (SELECT *, CASE WHEN exchange = 'HNX' THEN 1 ELSE 0 END AS is_hnx FROM sup_nf WHERE target IN (0, 1)),
tagged AS (
  SELECT m.*, 'train' AS split FROM model_rows m, split_years s WHERE m.year <= s.cutoff
  UNION ALL SELECT m.*, 'test' AS split FROM model_rows m, split_years s WHERE m.year = s.test_year
),
bounds AS (
  SELECT quantile_cont(ros, 0.01) AS ros_lo, quantile_cont(ros, 0.99) AS ros_hi,
         quantile_cont(tat, 0.01) AS tat_lo, quantile_cont(tat, 0.99) AS tat_hi
  FROM tagged WHERE split = 'train'
),
wins AS (
  SELECT t.ticker, t.year, t.split, t.exchange, t.is_finance, t.ros_next, t.target, t.cr, t.ds, t.size, t.is_hnx,
         t.ros AS raw_ros, t.tat AS raw_tat,
         least(greatest(t.ros, b.ros_lo), b.ros_hi) AS ros, least(greatest(t.tat, b.tat_lo), b.tat_hi) AS tat
  FROM tagged t, bounds b
),
log_plan AS (
  SELECT count(*) FILTER (WHERE cr < 0) = 0 AS log_cr, count(*) FILTER (WHERE tat < 0) = 0 AS log_tat
  FROM wins WHERE split = 'train'
),
unscaled AS (
  SELECT w.ticker, w.year, w.split, w.exchange, w.is_finance, w.ros_next, w.target,
         CASE WHEN l.log_cr THEN ln(1 + w.cr) ELSE w.cr END AS cr, w.ros, w.ds,
         CASE WHEN l.log_tat THEN ln(1 + w.tat) ELSE w.tat END AS tat, w.size, w.is_hnx
  FROM wins w, log_plan l
),
restored AS (
  SELECT u.ticker, u.year, u.target,
         CASE WHEN l.log_cr THEN exp(u.cr) - 1 ELSE u.cr END AS cr, u.ros, u.ds,
         CASE WHEN l.log_tat THEN exp(u.tat) - 1 ELSE u.tat END AS tat
  FROM unscaled u, log_plan l WHERE u.split = 'test'
),
altman AS (
  SELECT ticker, year, target, cr, ros, ds, tat, greatest(ds * tat, 1e-6) AS lev FROM restored
),
altman_z AS (
  SELECT ticker, year, target,
         1.2 * (cr - 1) * lev AS wc_proxy, 3.3 * ros * tat AS ebit_proxy,
         0.6 * least(greatest((1 - lev) / lev, -10), 10) AS equity_proxy, tat AS sales_to_assets,
         1.2 * (cr - 1) * lev + 3.3 * ros * tat + 0.6 * least(greatest((1 - lev) / lev, -10), 10) + tat AS z
  FROM altman
),
altman_scored AS (
  SELECT *, 1 / (1 + exp(least(greatest(z - 1.81, -50), 50))) AS score FROM altman_z
),
scores AS (SELECT target AS label, score FROM altman_scored)
