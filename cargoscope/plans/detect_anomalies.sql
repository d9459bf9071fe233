-- The union of the five anomaly rules over the whole range.
-- open columns: message
WITH s AS (
  SELECT timezone('UTC', created_at)::DATE AS date, count(*) AS n, sum(total_amount) AS rev
  FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
  GROUP BY 1
), days AS (
  SELECT date FROM s UNION SELECT DISTINCT timezone('UTC', created_at)::DATE FROM shipment WHERE deleted_at IS NULL
), r AS (
  SELECT d.date, coalesce(s.n, 0) AS n, coalesce(s.rev, 0) AS rev FROM days d LEFT JOIN s ON s.date = d.date
), st AS (
  SELECT count(*) AS cnt, avg(rev::DOUBLE) AS m, stddev_pop(rev::DOUBLE) AS sd FROM r
), span AS (
  SELECT min(date) AS lo, max(date) AS hi, count(*) AS cnt FROM r
), cal AS (
  SELECT g.d::DATE AS date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) g(d) WHERE cnt >= 2
), a AS (
  SELECT date, rev::DOUBLE / n AS aov FROM r WHERE n > 0
), ast AS (
  SELECT (SELECT count(*) FROM r) AS rows_all, count(*) AS with_orders, avg(aov) AS m, stddev_pop(aov) AS sd FROM a
), l AS (
  SELECT timezone('UTC', created_at)::DATE AS date, count(*) AS total,
         count(*) FILTER (WHERE status IN ('failed', 'returned', 'returned_to_sender')) AS failed,
         round(100.0 * count(*) FILTER (WHERE status = 'delivered') / count(*), 2) AS on_time_rate
  FROM shipment WHERE deleted_at IS NULL GROUP BY 1
), t AS (
  SELECT count(DISTINCT product_id) AS p, count(*) FILTER (WHERE quantity < min_threshold) AS low FROM stock
)
SELECT 'sales' AS category, 'sales' AS type, 'total_revenue' AS metric, rev::DOUBLE AS value,
       m + 2 * sd AS threshold, date,
       CASE WHEN abs(rev::DOUBLE - m) > 3 * sd THEN 'critical' ELSE 'warning' END AS severity, '' AS message
FROM r, st WHERE cnt >= 2 AND sd > 0 AND abs(rev::DOUBLE - m) > 2 * sd
UNION ALL
SELECT 'sales', 'sales', 'total_orders', 0.0, 1.0, cal.date, 'warning', ''
FROM cal LEFT JOIN r ON r.date = cal.date WHERE coalesce(r.n, 0) = 0
UNION ALL
SELECT 'business', 'aov_drop', 'avg_order_value', aov, m - 2 * sd, date,
       CASE WHEN aov < m - 3 * sd THEN 'critical' ELSE 'warning' END, ''
FROM a, ast WHERE rows_all >= 7 AND with_orders >= 5 AND sd > 0 AND aov < m - 2 * sd
UNION ALL
SELECT 'logistics', 'logistics', 'failure_rate', 100.0 * failed / total, 20.0, date, 'critical', ''
FROM l WHERE 100.0 * failed / total > 20
UNION ALL
SELECT 'logistics', 'logistics', 'on_time_rate', on_time_rate::DOUBLE, 80.0, date, 'warning', ''
FROM l WHERE on_time_rate > 0 AND on_time_rate < 80
UNION ALL
SELECT 'inventory', 'inventory', 'low_stock_percentage', 100.0 * low / p, 10.0, g.d::DATE, 'warning', ''
FROM t, generate_series(DATE '2026-10-03', DATE '2027-01-01', INTERVAL 1 DAY) g(d)
WHERE p > 0 AND 100.0 * low / p > 10
