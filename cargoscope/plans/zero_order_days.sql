-- Calendar days between the first and last rollup day without a net order.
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
), span AS (
  SELECT min(date) AS lo, max(date) AS hi, count(*) AS cnt FROM r
), cal AS (
  SELECT g.d::DATE AS date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) g(d) WHERE cnt >= 2
)
SELECT 'sales' AS category, 'sales' AS type, 'total_orders' AS metric, 0.0::DOUBLE AS value, 1.0::DOUBLE AS threshold,
       cal.date, 'warning' AS severity, '' AS message
FROM cal LEFT JOIN r ON r.date = cal.date WHERE coalesce(r.n, 0) = 0
