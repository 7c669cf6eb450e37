-- needs: bundle
-- Shared firms and keys, temporal leakage and finance rows of the split.
WITH tr AS (SELECT * FROM unscaled WHERE split = 'train'), te AS (SELECT * FROM unscaled WHERE split = 'test'),
span AS (SELECT ticker, min(year) AS y0, max(year) AS y1 FROM tr GROUP BY ticker),
lk AS (SELECT count(*) AS test_rows, count(s.y0) AS seen, count(*) FILTER (WHERE s.y0 < te.year) AS seen_earlier,
              count(*) FILTER (WHERE s.y1 > te.year) AS seen_later,
              count(*) FILTER (WHERE s.y0 < te.year AND s.y1 > te.year) AS seen_both,
              count(*) FILTER (WHERE coalesce(te.is_finance, false)) AS test_finance
       FROM te LEFT JOIN span s ON s.ticker = te.ticker),
keys AS (SELECT count(*) AS shared_keys FROM (SELECT ticker, year FROM unscaled GROUP BY ticker, year
                                              HAVING count(DISTINCT split) > 1))
SELECT (SELECT count(*) FROM tr) AS train_rows, lk.test_rows,
       (SELECT count(DISTINCT ticker) FROM tr) AS train_firms, (SELECT count(DISTINCT ticker) FROM te) AS test_firms,
       (SELECT count(*) FROM (SELECT DISTINCT ticker FROM tr INTERSECT SELECT DISTINCT ticker FROM te)) AS shared_firms,
       keys.shared_keys, lk.seen, lk.seen_earlier, lk.seen_later, lk.seen_both, lk.test_rows - lk.seen AS unseen,
       (SELECT count(*) FILTER (WHERE coalesce(is_finance, false)) FROM tr) AS train_finance, lk.test_finance,
       CASE WHEN keys.shared_keys > 0 THEN 'warn' ELSE 'ok' END AS verdict
FROM lk, keys
