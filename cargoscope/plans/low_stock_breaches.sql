-- Snapshot days (2026-10-03 .. 2027-01-01) where low positions exceed ten percent of products.
-- open columns: message
WITH t AS (
  SELECT count(DISTINCT product_id) AS p, count(*) FILTER (WHERE quantity < min_threshold) AS low FROM stock
)
SELECT 'inventory' AS category, 'inventory' AS type, 'low_stock_percentage' AS metric, 100.0 * low / p AS value,
       10.0 AS threshold, g.d::DATE AS date, 'warning' AS severity, '' AS message
FROM t, generate_series(DATE '2026-10-03', DATE '2027-01-01', INTERVAL 1 DAY) g(d)
WHERE p > 0 AND 100.0 * low / p > 10
