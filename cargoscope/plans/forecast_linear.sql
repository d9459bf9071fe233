-- 14-day forecast from the least-squares line through the 31-day net revenue history.
WITH s AS (
  SELECT timezone('UTC', created_at)::DATE AS date, sum(total_amount) AS v FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned') GROUP BY 1
), ser AS (
  SELECT g.d::DATE AS date, (g.d::DATE - DATE '2026-12-02') AS i, coalesce(s.v, 0)::DOUBLE AS y, s.v IS NOT NULL AS obs
  FROM generate_series(DATE '2026-12-02', DATE '2027-01-01', INTERVAL 1 DAY) g(d)
  LEFT JOIN s ON s.date = g.d::DATE
), steps AS (
  SELECT h FROM range(1, 15) t(h)
), fit AS (
  SELECT regr_slope(y, i) AS slope, regr_intercept(y, i) AS icpt, count(*) AS n FROM ser
), band AS (
  SELECT CASE WHEN count(*) >= 2 THEN 1.5 * stddev_pop(y - (icpt + slope * i)) ELSE 0 END AS b FROM ser, fit
), f AS (
  SELECT DATE '2027-01-01' + h::INTEGER AS date, greatest(icpt + slope * (n - 1 + h), 0.0) AS value, b
  FROM steps, fit, band
)
SELECT date, value, greatest(value - b, 0.0) AS confidence_low, value + b AS confidence_high FROM f
