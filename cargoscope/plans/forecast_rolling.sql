-- 14-day flat forecast at the mean of the last seven days of net revenue.
WITH s AS (
  SELECT timezone('UTC', created_at)::DATE AS date, sum(total_amount) AS v FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned') GROUP BY 1
), ser AS (
  SELECT g.d::DATE AS date, (g.d::DATE - DATE '2026-12-02') AS i, coalesce(s.v, 0)::DOUBLE AS y, s.v IS NOT NULL AS obs
  FROM generate_series(DATE '2026-12-02', DATE '2027-01-01', INTERVAL 1 DAY) g(d)
  LEFT JOIN s ON s.date = g.d::DATE
), steps AS (
  SELECT h FROM range(1, 15) t(h)
), prev AS (
  SELECT i, y, avg(y) OVER (ORDER BY i ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS pm FROM ser
), band AS (
  SELECT CASE WHEN count(*) >= 2 THEN 1.5 * stddev_pop(y - pm) ELSE 0 END AS b FROM prev WHERE i >= 7
), m AS (
  SELECT avg(y) AS v FROM ser WHERE i >= 24
)
SELECT DATE '2027-01-01' + h::INTEGER AS date, v AS value, greatest(v - b, 0.0) AS confidence_low, v + b AS confidence_high
FROM steps, m, band
