-- 14-day least-squares unit forecasts per product sold on at least three of the 31 history days.
WITH d AS (
  SELECT l.product_id, timezone('UTC', o.created_at)::DATE AS date, sum(l.quantity) AS q
  FROM order_line l JOIN customer_order o ON o.id = l.order_id
  WHERE o.deleted_at IS NULL AND o.status NOT IN ('cancelled', 'returned')
    AND timezone('UTC', o.created_at)::DATE BETWEEN DATE '2026-12-02' AND DATE '2027-01-01'
  GROUP BY 1, 2
), keys AS (
  SELECT product_id FROM d GROUP BY 1 HAVING count(*) >= 3
), ser AS (
  SELECT k.product_id, (g.d::DATE - DATE '2026-12-02') AS i, coalesce(d.q, 0)::DOUBLE AS y
  FROM keys k CROSS JOIN generate_series(DATE '2026-12-02', DATE '2027-01-01', INTERVAL 1 DAY) g(d)
  LEFT JOIN d ON d.product_id = k.product_id AND d.date = g.d::DATE
), fit AS (
  SELECT product_id, regr_slope(y, i) AS slope, regr_intercept(y, i) AS icpt FROM ser GROUP BY 1
), band AS (
  SELECT s.product_id, 1.5 * stddev_pop(y - (icpt + slope * i)) AS b FROM ser s JOIN fit USING (product_id) GROUP BY 1
), f AS (
  SELECT fit.product_id, DATE '2027-01-01' + h::INTEGER AS date, greatest(icpt + slope * (30 + h), 0.0) AS value, b
  FROM fit JOIN band USING (product_id), range(1, 15) t(h)
)
SELECT product_id, date, value, greatest(value - b, 0.0) AS confidence_low, value + b AS confidence_high FROM f
