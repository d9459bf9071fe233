-- Summed shipment counts, delivery-weighted mean hours (rounded daily means) and on-time rate.
WITH l AS (
  SELECT timezone('UTC', created_at)::DATE AS date, count(*) AS total,
         count(*) FILTER (WHERE status = 'delivered') AS delivered,
         count(*) FILTER (WHERE status IN ('failed', 'returned', 'returned_to_sender')) AS failed,
         round(coalesce(avg((epoch_us(delivered_at) - epoch_us(created_at)) / 3600000000.0)
                        FILTER (WHERE delivered_at IS NOT NULL), 0), 2) AS h
  FROM shipment WHERE deleted_at IS NULL GROUP BY 1
)
SELECT coalesce(sum(total), 0)::BIGINT AS total_shipments, coalesce(sum(delivered), 0)::BIGINT AS delivered_count,
       coalesce(sum(failed), 0)::BIGINT AS failed_count,
       CASE WHEN coalesce(sum(delivered), 0) = 0 THEN 0.0 ELSE sum(h * delivered) / sum(delivered) END::DOUBLE AS avg_delivery_hours,
       CASE WHEN coalesce(sum(total), 0) = 0 THEN 0.0 ELSE sum(delivered)::DOUBLE / sum(total) * 100 END AS on_time_rate
FROM l
