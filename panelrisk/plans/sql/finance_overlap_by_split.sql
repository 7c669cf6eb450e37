-- needs: featured
-- Finance rows and firms per split (test: the last labelled year), in either and in both.
WITH f AS (SELECT * FROM featured WHERE target IS NOT NULL AND is_finance),
tr AS (SELECT * FROM f WHERE year < (SELECT max(year) FROM featured WHERE target IS NOT NULL)),
te AS (SELECT * FROM f WHERE year = (SELECT max(year) FROM featured WHERE target IS NOT NULL))
SELECT 'train' AS scope, (SELECT count(*) FROM tr) AS rows, (SELECT count(DISTINCT ticker) FROM tr) AS firms
UNION ALL SELECT 'test', (SELECT count(*) FROM te), (SELECT count(DISTINCT ticker) FROM te)
UNION ALL SELECT 'union', NULL, (SELECT count(*) FROM (SELECT ticker FROM tr UNION SELECT ticker FROM te))
UNION ALL SELECT 'both', NULL, (SELECT count(*) FROM (SELECT ticker FROM tr INTERSECT SELECT ticker FROM te))
