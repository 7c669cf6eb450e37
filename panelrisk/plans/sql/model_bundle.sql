-- needs: bundle
-- Train and test rows with unscaled and standardized inputs.
WITH m AS (
  SELECT avg(cr) AS m_cr, avg(ros) AS m_ros, avg(ds) AS m_ds, avg(tat) AS m_tat, avg(size) AS m_size, avg(is_hnx) AS m_hnx,
         coalesce(nullif(stddev_pop(cr), 0), 1) AS s_cr, coalesce(nullif(stddev_pop(ros), 0), 1) AS s_ros,
         coalesce(nullif(stddev_pop(ds), 0), 1) AS s_ds, coalesce(nullif(stddev_pop(tat), 0), 1) AS s_tat,
         coalesce(nullif(stddev_pop(size), 0), 1) AS s_size, coalesce(nullif(stddev_pop(is_hnx), 0), 1) AS s_hnx
  FROM unscaled WHERE split = 'train')
SELECT u.ticker, u.year, u.split, u.exchange, u.is_finance, u.ros_next, CAST(u.target AS INTEGER) AS target,
       u.cr, u.ros, u.ds, u.tat, u.size, CAST(u.is_hnx AS INTEGER) AS is_hnx,
       (u.cr - m_cr) / s_cr AS cr_scaled, (u.ros - m_ros) / s_ros AS ros_scaled, (u.ds - m_ds) / s_ds AS ds_scaled,
       (u.tat - m_tat) / s_tat AS tat_scaled, (u.size - m_size) / s_size AS size_scaled,
       (u.is_hnx - m_hnx) / s_hnx AS is_hnx_scaled
FROM unscaled u, m
