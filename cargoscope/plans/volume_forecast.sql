-- 14-day forecast of order and shipment counts from the least-squares line through 31 days.
WITH c AS (
  SELECT 'order_count' AS metric, timezone('UTC', created_at)::DATE AS date FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
  UNION ALL SELECT 'shipment_count', timezone('UTC', created_at)::DATE FROM shipment WHERE deleted_at IS NULL
), n AS (
  SELECT metric, date, count(*) AS n FROM c WHERE date BETWEEN DATE '2026-12-02' AND DATE '2027-01-01' GROUP BY ALL
), ser AS (
  SELECT m.metric, i, coalesce(n.n, 0)::DOUBLE AS y
  FROM (SELECT metric FROM n GROUP BY 1 HAVING count(*) >= 3) m CROSS JOIN range(0, 31) t(i)
  LEFT JOIN n ON n.metric = m.metric AND n.date = DATE '2026-12-02' + i::INTEGER
), fit AS (
  SELECT metric, regr_slope(y, i) AS slope, regr_intercept(y, i) AS icpt FROM ser GROUP BY 1
), band AS (
  SELECT metric, 1.5 * stddev_pop(y - (icpt + slope * i)) AS b FROM ser JOIN fit USING (metric) GROUP BY 1
), f AS (
  SELECT metric, DATE '2027-01-01' + h::INTEGER AS date, greatest(icpt + slope * (30 + h), 0.0) AS value, b
  FROM fit JOIN band USING (metric) CROSS JOIN range(1, 15) t(h)
)
SELECT metric, date, value, greatest(value - b, 0.0) AS confidence_low, value + b AS confidence_high FROM f
