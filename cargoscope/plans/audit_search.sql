-- The system actor's shipment status updates in Q1 2026, newest 50, with empty text for missing values.
SELECT id, actor_email, action, coalesce(entity_type, '') AS entity_type,
       coalesce(entity_ids, []::VARCHAR[]) AS entity_ids, coalesce(params_snip, '') AS params_snip,
       result_status, coalesce(error_message, '') AS error_message, coalesce(trace_id, '') AS trace_id,
       created_at
FROM action_log
WHERE actor_email = 'system' AND action = 'shipments.update_status'
  AND created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
ORDER BY created_at DESC, id LIMIT 50
