-- Rollup days whose average order value falls more than two population deviations below the mean.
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
), a AS (
  SELECT date, rev::DOUBLE / n AS aov FROM r WHERE n > 0
), st AS (
  SELECT (SELECT count(*) FROM r) AS rows_all, count(*) AS with_orders, avg(aov) AS m, stddev_pop(aov) AS sd FROM a
)
SELECT 'business' AS category, 'aov_drop' AS type, 'avg_order_value' AS metric, aov AS value,
       m - 2 * sd AS threshold, date,
       CASE WHEN aov < m - 3 * sd THEN 'critical' ELSE 'warning' END AS severity, '' AS message
FROM a, st WHERE rows_all >= 7 AND with_orders >= 5 AND sd > 0 AND aov < m - 2 * sd
