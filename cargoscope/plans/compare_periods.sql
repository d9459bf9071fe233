-- Seven metrics in Q4 2026 (A) against Q3 2026 (B): change, direction and significance.
WITH p AS (
  SELECT 'a' AS k, TIMESTAMPTZ '2026-10-01 00:00:00+00' AS lo, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS hi
  UNION ALL SELECT 'b', TIMESTAMPTZ '2026-07-01 00:00:00+00', TIMESTAMPTZ '2026-10-01 00:00:00+00'
), o AS (
  SELECT p.k,
         count(*) FILTER (WHERE status NOT IN ('cancelled', 'returned')) AS n,
         sum(total_amount) FILTER (WHERE status NOT IN ('cancelled', 'returned')) AS rev,
         count(*) AS live, count(*) FILTER (WHERE status = 'cancelled') AS canc
  FROM customer_order c JOIN p ON c.created_at >= p.lo AND c.created_at < p.hi
  WHERE deleted_at IS NULL GROUP BY 1
), s AS (
  SELECT p.k, count(*) AS shipments,
         count(*) FILTER (WHERE status = 'delivered') AS delivered,
         count(*) FILTER (WHERE status = 'delivered'
                          AND (epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0 <= 168) AS on_time
  FROM shipment sh JOIN p ON sh.created_at >= p.lo AND sh.created_at < p.hi
  WHERE deleted_at IS NULL GROUP BY 1
), low AS (
  SELECT count(*) FILTER (WHERE min_threshold > 0 AND quantity < min_threshold) AS low FROM stock
), w AS (
  SELECT p.k,
         coalesce(o.rev, 0)::DOUBLE AS revenue,
         coalesce(o.n, 0)::DOUBLE AS order_count,
         CASE WHEN coalesce(o.n, 0) = 0 THEN 0.0 ELSE o.rev::DOUBLE / o.n END AS aov,
         CASE WHEN coalesce(o.live, 0) = 0 THEN 0.0 ELSE 100.0 * o.canc / o.live END AS cancellation_rate,
         coalesce(s.shipments, 0)::DOUBLE AS shipment_count,
         CASE WHEN coalesce(s.delivered, 0) = 0 THEN 0.0 ELSE 100.0 * s.on_time / s.delivered END AS on_time_rate,
         low.low::DOUBLE AS low_stock_count
  FROM p LEFT JOIN o ON o.k = p.k LEFT JOIN s ON s.k = p.k, low
), l AS (
  SELECT k, 'revenue' AS metric, revenue AS v FROM w
  UNION ALL SELECT k, 'order_count', order_count FROM w
  UNION ALL SELECT k, 'aov', aov FROM w
  UNION ALL SELECT k, 'cancellation_rate', cancellation_rate FROM w
  UNION ALL SELECT k, 'shipment_count', shipment_count FROM w
  UNION ALL SELECT k, 'on_time_rate', on_time_rate FROM w
  UNION ALL SELECT k, 'low_stock_count', low_stock_count FROM w
), ab AS (
  SELECT metric, max(v) FILTER (WHERE k = 'a') AS value_a, max(v) FILTER (WHERE k = 'b') AS value_b
  FROM l GROUP BY metric
), d AS (
  SELECT metric, value_a, value_b, value_a - value_b AS absolute_delta,
         CASE WHEN value_b = 0 THEN 0.0 ELSE (value_a - value_b) / value_b * 100 END AS percent_change
  FROM ab
)
SELECT *, CASE WHEN absolute_delta > 0 THEN 'up' WHEN absolute_delta < 0 THEN 'down' ELSE 'flat' END AS direction,
       CASE WHEN abs(percent_change) >= 15 THEN 'major' WHEN abs(percent_change) >= 5 THEN 'minor' ELSE 'noise' END AS significance
FROM d
