-- Firm-years whose amounts break a balance-sheet identity.
WITH p AS (
  SELECT DISTINCT ticker, exchange, year, indicator, file_id, scope,
         CASE WHEN regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(value AS DOUBLE) END AS num
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, exchange, year, indicator
                                     ORDER BY uploaded_at DESC NULLS LAST, file_id DESC, col_idx, row_idx) AS rn
        FROM value_cells WHERE value IS NOT NULL AND value <> '') WHERE rn = 1),
roles(rule, side, indicator) AS (VALUES
  ('assets_sum', 'left', 'I. TÀI SẢN NGẮN HẠN'), ('assets_sum', 'left', 'II. TÀI SẢN DÀI HẠN'), ('assets_sum', 'right', 'A. TỔNG TÀI SẢN'),
  ('funding_sum', 'left', 'I. TỔNG NỢ PHẢI TRẢ'), ('funding_sum', 'left', 'II. VỐN CHỦ SỞ HỮU'), ('funding_sum', 'right', 'A. TỔNG TÀI SẢN'),
  ('current_assets', 'left', 'I. TÀI SẢN NGẮN HẠN'), ('current_assets', 'right', 'A. TỔNG TÀI SẢN'),
  ('current_liabilities', 'left', '1. Nợ ngắn hạn'), ('current_liabilities', 'right', 'I. TỔNG NỢ PHẢI TRẢ')),
sides AS (
  SELECT p.ticker, p.exchange, p.year, r.rule, sum(num) FILTER (side = 'left') AS left_side, sum(num) FILTER (side = 'right') AS right_side,
         count(num) AS known, count(DISTINCT (file_id, coalesce(scope, ''))) > 1 AS mixed
  FROM p JOIN roles r ON r.indicator = p.indicator GROUP BY ALL)
SELECT ticker, exchange, year, rule, left_side, right_side, left_side - right_side AS gap, mixed
FROM sides
WHERE known = (SELECT count(*) FROM roles WHERE roles.rule = sides.rule)
  AND CASE WHEN rule LIKE '%_sum' THEN abs(left_side - right_side) ELSE left_side - right_side END > 0.001 * abs(right_side)
