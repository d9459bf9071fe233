-- Rollup days whose revenue lies more than two population deviations from the mean day.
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
)
SELECT 'sales' AS category, 'sales' AS type, 'total_revenue' AS metric, rev::DOUBLE AS value,
       m + 2 * sd AS threshold, date,
       CASE WHEN abs(rev::DOUBLE - m) > 3 * sd THEN 'critical' ELSE 'warning' END AS severity, '' AS message
FROM r, st WHERE cnt >= 2 AND sd > 0 AND abs(rev::DOUBLE - m) > 2 * sd
