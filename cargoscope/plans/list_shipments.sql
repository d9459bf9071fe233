-- Live shipments in transit or at a hub by estimated delivery (unknown last): first page and total.
WITH m AS (
  SELECT id, order_id, carrier_id, status, estimated_delivery_at FROM shipment
  WHERE deleted_at IS NULL AND status IN ('in_transit', 'at_hub')
)
SELECT *, (SELECT count(*) FROM m)::BIGINT AS total_count FROM m
ORDER BY estimated_delivery_at ASC NULLS LAST, id LIMIT 20
