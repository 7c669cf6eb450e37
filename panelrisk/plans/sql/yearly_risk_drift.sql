-- needs: featured
-- At-risk share and medians per year, with the change from the previous year.
SELECT year, rows, at_risk, share, median_ros, median_tat, share - lag(share) OVER (ORDER BY year) AS change_share
FROM (SELECT year, count(*) AS rows, count(*) FILTER (WHERE target = 1) AS at_risk,
             (count(*) FILTER (WHERE target = 1)) / count(*) AS share,
             quantile_cont(ros, 0.5) AS median_ros, quantile_cont(tat, 0.5) AS median_tat
      FROM supervised GROUP BY year)
