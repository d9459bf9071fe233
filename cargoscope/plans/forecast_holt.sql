-- 14-day forecast by Holt's linear trend (alpha 0.3, beta 0.2) over the net revenue history.
WITH RECURSIVE s AS (
  SELECT timezone('UTC', created_at)::DATE AS date, sum(total_amount) AS v FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned') GROUP BY 1
), ser AS (
  SELECT (g.d::DATE - DATE '2026-12-02') AS i, coalesce(s.v, 0)::DOUBLE AS y
  FROM generate_series(DATE '2026-12-02', DATE '2027-01-01', INTERVAL 1 DAY) g(d)
  LEFT JOIN s ON s.date = g.d::DATE
), hs AS (
  SELECT 1 AS i, (SELECT y FROM ser WHERE i = 0) AS l,
         (SELECT y FROM ser WHERE i = 1) - (SELECT y FROM ser WHERE i = 0) AS b, NULL::DOUBLE AS r
  UNION ALL
  SELECT hs.i + 1, 0.3 * ser.y + 0.7 * (hs.l + hs.b),
         0.2 * ((0.3 * ser.y + 0.7 * (hs.l + hs.b)) - hs.l) + 0.8 * hs.b,
         ser.y - (hs.l + hs.b)
  FROM hs JOIN ser ON ser.i = hs.i
), fin AS (
  SELECT l, b FROM hs ORDER BY i DESC LIMIT 1
), band AS (
  SELECT CASE WHEN count(r) >= 2 THEN 1.5 * stddev_pop(r) ELSE 0 END AS bd FROM hs
), f AS (
  SELECT DATE '2027-01-01' + h::INTEGER AS date, greatest(l + h * b, 0.0) AS value, bd
  FROM range(1, 15) t(h), fin, band
)
SELECT date, value, greatest(value - bd, 0.0) AS confidence_low, value + bd AS confidence_high FROM f
