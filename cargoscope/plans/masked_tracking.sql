-- The public view of live shipments: masked names, events without notes or payloads.
WITH e AS (
  SELECT shipment_id, list({'event_type': event_type, 'location_city': location_city, 'location_hub': location_hub, 'occurred_at': occurred_at}
                           ORDER BY occurred_at, id) AS events
  FROM shipment_event GROUP BY 1
)
SELECT tracking_number, status, estimated_delivery_at, delivered_at, current_location_city, current_location_hub, delivery_attempts,
       CASE WHEN length(recipient.full_name) <= 2 THEN recipient.full_name
            ELSE left(recipient.full_name, 1) || repeat('*', length(recipient.full_name) - 2) || right(recipient.full_name, 1) END AS recipient_name_masked,
       recipient.city AS recipient_city, coalesce(e.events, []) AS events, s.id AS shipment_id
FROM shipment s LEFT JOIN e ON e.shipment_id = s.id WHERE s.deleted_at IS NULL
