-- Daily sales of net orders and logistics of live shipments, one row per day with either.
WITH s AS (
  SELECT timezone('UTC', created_at)::DATE AS date, count(*) AS n, sum(total_amount) AS rev
  FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
  GROUP BY 1
), l AS (
  SELECT timezone('UTC', created_at)::DATE AS date, count(*) AS total_shipments,
         count(*) FILTER (WHERE status = 'delivered') AS delivered_count,
         count(*) FILTER (WHERE status IN ('failed', 'returned', 'returned_to_sender')) AS failed_count,
         avg((epoch_us(delivered_at) - epoch_us(created_at)) / 3600000000.0)
           FILTER (WHERE delivered_at IS NOT NULL) AS h
  FROM shipment WHERE deleted_at IS NULL
  GROUP BY 1
)
SELECT coalesce(s.date, l.date) AS date,
       coalesce(s.n, 0)::BIGINT AS total_orders,
       coalesce(s.rev, 0)::DECIMAL(22,2) AS total_revenue,
       coalesce(((((s.rev * 100)::HUGEINT * 2 + s.n) // (2 * s.n))::DECIMAL(22,0) * 0.01), 0)::DECIMAL(22,2) AS avg_order_size,
       coalesce(l.total_shipments, 0)::BIGINT AS total_shipments,
       coalesce(l.delivered_count, 0)::BIGINT AS delivered_count,
       coalesce(l.failed_count, 0)::BIGINT AS failed_count,
       round(coalesce(l.h, 0), 2)::DOUBLE AS avg_delivery_hours,
       coalesce(round(100.0 * l.delivered_count / l.total_shipments, 2), 0)::DOUBLE AS on_time_rate
FROM s FULL OUTER JOIN l ON s.date = l.date
