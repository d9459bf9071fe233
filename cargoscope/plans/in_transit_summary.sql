-- Shipments still moving on 2026-12-31: total, per status, top 20 carriers and hubs, ETAs due that day.
WITH s AS (
  SELECT status, carrier_id, coalesce(current_location_hub, '') AS hub,
         coalesce(timezone('UTC', estimated_delivery_at)::DATE = DATE '2026-12-31', false) AS eta
  FROM shipment
  WHERE deleted_at IS NULL AND status IN ('created', 'label_created', 'awaiting_pickup', 'picked_up',
    'in_transit', 'at_hub', 'out_for_delivery', 'delivery_attempted', 'held_at_office')
), c AS (
  SELECT carrier_id AS key, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, carrier_id) AS r
  FROM s GROUP BY carrier_id
), h AS (
  SELECT hub AS key, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, hub) AS r FROM s GROUP BY hub
)
SELECT 'total' AS dimension, NULL::VARCHAR AS key, count(*)::BIGINT AS shipments, NULL::INTEGER AS rank FROM s
UNION ALL SELECT 'status', status, count(*)::BIGINT, NULL::INTEGER FROM s GROUP BY status
UNION ALL SELECT 'carrier', key, n::BIGINT, r::INTEGER FROM c WHERE r <= 20
UNION ALL SELECT 'hub', key, n::BIGINT, r::INTEGER FROM h WHERE r <= 20
UNION ALL SELECT 'eta_today', NULL, count(*) FILTER (WHERE eta)::BIGINT, NULL::INTEGER FROM s
