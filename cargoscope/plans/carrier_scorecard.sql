-- Every carrier's shipment counts, on-time deliveries within 168 hours and rank, worst first.
WITH s AS (
  SELECT carrier_id, status,
         (epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0 AS h
  FROM shipment WHERE deleted_at IS NULL
), agg AS (
  SELECT carrier_id,
         count(*) AS total,
         count(*) FILTER (WHERE status = 'delivered') AS delivered,
         count(*) FILTER (WHERE status = 'delivered' AND h <= 168) AS on_time,
         count(*) FILTER (WHERE status = 'delivered' AND h > 168) AS late,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
         count(*) FILTER (WHERE status = 'returned') AS returned,
         avg(h) FILTER (WHERE status = 'delivered') AS avg_h
  FROM s GROUP BY carrier_id
), card AS (
  SELECT c.id AS carrier_id, c.name AS carrier_name, c.is_active,
         coalesce(a.total, 0)::BIGINT AS total, coalesce(a.delivered, 0)::BIGINT AS delivered,
         coalesce(a.on_time, 0)::BIGINT AS on_time, coalesce(a.late, 0)::BIGINT AS late,
         coalesce(a.cancelled, 0)::BIGINT AS cancelled, coalesce(a.returned, 0)::BIGINT AS returned,
         coalesce(a.avg_h, 0)::DOUBLE AS avg_transit_hours,
         CASE WHEN coalesce(a.delivered, 0) = 0 THEN 0.0
              ELSE a.on_time::DOUBLE / a.delivered END AS on_time_rate
  FROM carrier c LEFT JOIN agg a ON a.carrier_id = c.id
)
SELECT *, row_number() OVER (ORDER BY on_time_rate ASC, delivered DESC, carrier_id ASC)::BIGINT AS rank
FROM card
