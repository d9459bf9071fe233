-- Visits of live shipments to each stage: from a stage's first event to the next stage's first.
WITH e AS (
  SELECT s.carrier_id, e.shipment_id, e.id, e.occurred_at, replace(lower(trim(e.event_type)), ' ', '_') AS stage
  FROM shipment_event e JOIN shipment s ON s.id = e.shipment_id WHERE s.deleted_at IS NULL
), k AS (
  SELECT *, lag(stage) OVER (PARTITION BY shipment_id ORDER BY occurred_at, id) AS before FROM e
  WHERE stage IN ('created', 'label_created', 'awaiting_pickup', 'picked_up', 'in_transit', 'at_hub', 'out_for_delivery', 'delivery_attempted',
    'held_at_office', 'delivered', 'failed', 'redirected', 'returned_to_sender', 'returned', 'cancelled')
), v AS (
  SELECT carrier_id, stage, date_diff('microsecond', occurred_at, lead(occurred_at) OVER (PARTITION BY shipment_id ORDER BY occurred_at, id)) / 3.6e9 AS h
  FROM k WHERE before IS DISTINCT FROM stage
)
SELECT carrier_id, stage, count(*) AS visits, avg(h) AS mean_hours, quantile_cont(h, 0.5) AS median_hours, quantile_cont(h, 0.95) AS p95_hours
FROM v WHERE h IS NOT NULL GROUP BY ALL
