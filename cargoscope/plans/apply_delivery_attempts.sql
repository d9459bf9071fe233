-- Delivery attempts numbered per shipment by time, with outcome and the status each leaves.
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY occurred_at, id)::INTEGER AS n FROM delivery_attempt
)
SELECT a.id AS attempt_id, a.shipment_id, a.n AS assigned_number,
       CASE WHEN NOT EXISTS (SELECT 1 FROM shipment s WHERE s.id = a.shipment_id) THEN 'unknown_shipment'
            WHEN a.n > 3 THEN 'rejected' ELSE 'accepted' END AS outcome,
       CASE WHEN a.n IN (1, 2) THEN 'delivery_attempted' WHEN a.n = 3 THEN 'returned_to_sender' END AS status_after,
       a.attempt_number <> a.n AS number_mismatch
FROM a
