-- needs: featured
-- Missing values per column of the featured table.
SELECT feature, n_total, n_missing, 100.0 * n_missing / n_total AS pct_missing FROM (
  SELECT 'cr' AS feature, count(*) AS n_total, count(*) FILTER (WHERE cr IS NULL) AS n_missing FROM featured
  UNION ALL SELECT 'ros', count(*), count(*) FILTER (WHERE ros IS NULL) FROM featured
  UNION ALL SELECT 'ds', count(*), count(*) FILTER (WHERE ds IS NULL) FROM featured
  UNION ALL SELECT 'tat', count(*), count(*) FILTER (WHERE tat IS NULL) FROM featured
  UNION ALL SELECT 'size', count(*), count(*) FILTER (WHERE size IS NULL) FROM featured
  UNION ALL SELECT 'target', count(*), count(*) FILTER (WHERE target IS NULL) FROM featured
  UNION ALL SELECT 'ros_next', count(*), count(*) FILTER (WHERE ros_next IS NULL) FROM featured)
