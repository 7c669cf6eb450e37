-- needs: featured
-- Equal-width histograms: 35 bins per feature (featured rows), 20 per feature and label (supervised rows).
WITH lf_all AS (UNPIVOT (SELECT cr, ros, ds, tat, size FROM featured) ON cr, ros, ds, tat, size INTO NAME feature VALUE value),
lf_t AS (UNPIVOT (SELECT target, cr, ros, ds, tat, size FROM supervised) ON cr, ros, ds, tat, size INTO NAME feature VALUE value),
series AS (SELECT feature, CAST(NULL AS INTEGER) AS target, 35 AS bins, value FROM lf_all
           UNION ALL SELECT feature, target, 20, value FROM lf_t),
rng AS (SELECT feature, target, bins, count(*) AS n,
               CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS r_lo,
               CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS r_hi
        FROM series GROUP BY feature, target, bins),
idx AS (SELECT s.feature, s.target, s.value, r.bins, r.r_lo, r.r_hi, (r.r_hi - r.r_lo) / r.bins AS w,
               least(greatest(CAST(floor((s.value - r.r_lo) * (r.bins / (r.r_hi - r.r_lo))) AS INTEGER), 0), r.bins - 1) AS i0
        FROM series s JOIN rng r ON s.feature = r.feature AND s.target IS NOT DISTINCT FROM r.target),
adj AS (SELECT *, CASE WHEN value < r_lo + i0 * w THEN i0 - 1
                       WHEN value >= (CASE WHEN i0 + 1 = bins THEN r_hi ELSE r_lo + (i0 + 1) * w END) AND i0 <> bins - 1 THEN i0 + 1
                       ELSE i0 END AS i1 FROM idx),
cnt AS (SELECT feature, target, least(greatest(i1, 0), bins - 1) + 1 AS bin, count(*) AS c FROM adj GROUP BY ALL),
grid AS (SELECT r.*, t.bin FROM rng r, unnest(range(1, r.bins + 1)) AS t(bin))
SELECT g.feature, g.target, CAST(g.bin AS INTEGER) AS bin,
       g.r_lo + (g.bin - 1) * ((g.r_hi - g.r_lo) / g.bins) AS lo,
       CASE WHEN g.bin = g.bins THEN g.r_hi ELSE g.r_lo + g.bin * ((g.r_hi - g.r_lo) / g.bins) END AS hi,
       coalesce(cnt.c, 0) AS count, coalesce(cnt.c, 0) / (g.n * ((g.r_hi - g.r_lo) / g.bins)) AS density
FROM grid g LEFT JOIN cnt ON cnt.feature = g.feature AND cnt.target IS NOT DISTINCT FROM g.target AND cnt.bin = g.bin
