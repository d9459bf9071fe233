-- Seven business metrics for each calendar month of 2026.
WITH m AS (
  SELECT (DATE '2026-01-01' + to_months(i::INTEGER))::DATE AS ps FROM range(12) t(i)
), o AS (
  SELECT date_trunc('month', timezone('UTC', created_at))::DATE AS ps,
         count(*) FILTER (WHERE status NOT IN ('cancelled', 'returned')) AS n,
         sum(total_amount) FILTER (WHERE status NOT IN ('cancelled', 'returned')) AS rev,
         count(*) AS live, count(*) FILTER (WHERE status = 'cancelled') AS canc
  FROM customer_order
  WHERE deleted_at IS NULL AND created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY 1
), s AS (
  SELECT date_trunc('month', timezone('UTC', created_at))::DATE AS ps, count(*) AS shipments,
         count(*) FILTER (WHERE status = 'delivered') AS delivered,
         count(*) FILTER (WHERE status = 'delivered'
                          AND (epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0 <= 168) AS on_time
  FROM shipment
  WHERE deleted_at IS NULL AND created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY 1
), low AS (
  SELECT count(*) FILTER (WHERE min_threshold > 0 AND quantity < min_threshold) AS low FROM stock
), w AS (
  SELECT m.ps,
         coalesce(o.rev, 0)::DOUBLE AS revenue,
         coalesce(o.n, 0)::DOUBLE AS order_count,
         CASE WHEN coalesce(o.n, 0) = 0 THEN 0.0 ELSE o.rev::DOUBLE / o.n END AS aov,
         CASE WHEN coalesce(o.live, 0) = 0 THEN 0.0 ELSE 100.0 * o.canc / o.live END AS cancellation_rate,
         coalesce(s.shipments, 0)::DOUBLE AS shipment_count,
         CASE WHEN coalesce(s.delivered, 0) = 0 THEN 0.0 ELSE 100.0 * s.on_time / s.delivered END AS on_time_rate,
         low.low::DOUBLE AS low_stock_count
  FROM m LEFT JOIN o ON o.ps = m.ps LEFT JOIN s ON s.ps = m.ps, low
)
SELECT ps AS period_start, 'revenue' AS metric, revenue AS value FROM w
UNION ALL SELECT ps, 'order_count', order_count FROM w
UNION ALL SELECT ps, 'aov', aov FROM w
UNION ALL SELECT ps, 'cancellation_rate', cancellation_rate FROM w
UNION ALL SELECT ps, 'shipment_count', shipment_count FROM w
UNION ALL SELECT ps, 'on_time_rate', on_time_rate FROM w
UNION ALL SELECT ps, 'low_stock_count', low_stock_count FROM w
