-- needs: bundle
-- Mean score and positive share in ten uniform bins (right-closed), non-empty bins only.
WITH edges AS (SELECT unnest([0.1, 0.2, 0.30000000000000004, 0.4, 0.5, 0.6000000000000001, 0.7000000000000001, 0.8, 0.9]) AS e),
b AS (SELECT s.score, s.label, (SELECT count(*) FROM edges WHERE e < s.score) AS bin FROM scores s),
ok AS (SELECT count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label <> 1) > 0 AS two FROM scores)
SELECT CAST(bin AS INTEGER) AS bin, avg(score) AS mean_score, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_share,
       count(*) AS rows
FROM b, ok WHERE ok.two GROUP BY bin
