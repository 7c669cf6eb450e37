-- needs: featured
-- Share of firms at risk next year, per exchange and year, with feature means and spreads.
SELECT exchange, year, count(*) AS firms, count(*) FILTER (WHERE target = 1) AS at_risk,
       (count(*) FILTER (WHERE target = 1)) / count(*) AS share,
       avg(cr) AS mean_cr, avg(ros) AS mean_ros, avg(ds) AS mean_ds, avg(tat) AS mean_tat, avg(size) AS mean_size,
       stddev_samp(cr) AS sd_cr, stddev_samp(ros) AS sd_ros, stddev_samp(ds) AS sd_ds,
       stddev_samp(tat) AS sd_tat, stddev_samp(size) AS sd_size
FROM supervised GROUP BY exchange, year
