-- Orders named by bulk status updates moved to shipped, each checked against its status before the batch.
WITH ids AS (
  SELECT DISTINCT u.order_id FROM action_log a, unnest(a.entity_ids) AS u(order_id)
  WHERE a.action = 'orders.bulk_update_status' AND u.order_id IS NOT NULL
), j AS (
  SELECT ids.order_id, o.status AS previous_status, o.cancel_reason, o.id IS NOT NULL AS found,
         o.status IN ('processing') AS ok
  FROM ids LEFT JOIN customer_order o ON o.id = ids.order_id AND o.deleted_at IS NULL
)
SELECT order_id,
       CASE WHEN NOT found THEN 'not_found' WHEN NOT coalesce(ok, false) THEN 'invalid_transition' ELSE 'success' END AS outcome,
       previous_status,
       CASE WHEN found AND ok THEN 'shipped' ELSE previous_status END AS new_status,
       CASE WHEN found AND ok THEN 'Bulk dispatch' ELSE cancel_reason END AS cancel_reason
FROM j
