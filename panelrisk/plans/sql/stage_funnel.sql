-- needs: featured
-- Rows per stage and year, and per stage in total.
SELECT stage, year, count(*) AS rows FROM (
  SELECT 'panel' AS stage, year FROM clean_panel
  UNION ALL SELECT 'missing', year FROM missing_stage
  UNION ALL SELECT 'invalid', year FROM invalid_stage
  UNION ALL SELECT 'featured', year FROM featured
  UNION ALL SELECT 'supervised', year FROM supervised
) GROUP BY GROUPING SETS ((stage, year), (stage))
