-- Each shipment's place from its latest tracking event that names one.
WITH e AS (
  SELECT shipment_id, arg_max({'c': nullif(location_city, ''), 'h': nullif(location_hub, '')}, (occurred_at, id)) AS l
  FROM shipment_event WHERE trim(coalesce(location_city, '')) <> '' OR trim(coalesce(location_hub, '')) <> '' GROUP BY 1
)
SELECT s.id AS shipment_id, CASE WHEN e.l IS NULL THEN current_location_city ELSE e.l.c END AS current_location_city,
       CASE WHEN e.l IS NULL THEN current_location_hub ELSE e.l.h END AS current_location_hub
FROM shipment s LEFT JOIN e ON e.shipment_id = s.id
