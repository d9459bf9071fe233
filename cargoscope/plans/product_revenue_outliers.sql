-- Per product, days of net-order revenue more than two population deviations from the product's mean day.
WITH d AS (
  SELECT l.product_id, timezone('UTC', o.created_at)::DATE AS date, sum(l.subtotal)::DOUBLE AS v
  FROM order_line l JOIN customer_order o ON o.id = l.order_id
  WHERE o.deleted_at IS NULL AND o.status NOT IN ('cancelled', 'returned')
  GROUP BY 1, 2
), st AS (
  SELECT product_id, count(*) AS n, avg(v) AS m, stddev_pop(v) AS sd FROM d GROUP BY 1
)
SELECT d.product_id, d.date, d.v AS value, m + 2 * sd AS threshold,
       CASE WHEN abs(v - m) > 3 * sd THEN 'critical' ELSE 'warning' END AS severity
FROM d JOIN st USING (product_id) WHERE n >= 2 AND sd > 0 AND abs(v - m) > 2 * sd
