-- Open live shipments of the busiest carrier moved to the smallest other active carrier id.
WITH busiest AS (
  SELECT carrier_id AS from_id FROM shipment WHERE deleted_at IS NULL
  GROUP BY carrier_id ORDER BY count(*) DESC, carrier_id LIMIT 1
), target AS (
  SELECT min(c.id) AS to_id FROM carrier c, busiest WHERE c.is_active AND c.id <> busiest.from_id
)
SELECT s.id AS shipment_id, b.from_id AS from_carrier_id, t.to_id AS to_carrier_id, s.status
FROM shipment s, busiest b, target t
WHERE s.deleted_at IS NULL AND s.carrier_id = b.from_id AND t.to_id IS NOT NULL
  AND s.status IN ('created', 'label_created', 'awaiting_pickup', 'picked_up', 'in_transit', 'at_hub')
