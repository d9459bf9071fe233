-- Every raw bus message decoded into envelope fields, with the first failed check.
-- open columns: data
WITH b AS (
  SELECT subject, received_at, body, CASE WHEN json_valid(body) THEN body END AS jb FROM bus_event
), b2 AS (
  SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS obj FROM b
), f AS (
  SELECT subject, received_at, body, obj,
         CASE WHEN obj AND json_type(jb, '$.id') = 'VARCHAR' THEN json_extract_string(jb, '$.id') END AS event_id,
         CASE WHEN obj AND json_type(jb, '$.type') = 'VARCHAR' THEN json_extract_string(jb, '$.type') END AS event_type,
         CASE WHEN obj AND json_type(jb, '$.source') = 'VARCHAR' THEN json_extract_string(jb, '$.source') END AS source,
         CASE WHEN obj AND json_type(jb, '$.timestamp') = 'VARCHAR' THEN json_extract_string(jb, '$.timestamp') END AS ts_text,
         CASE WHEN obj AND json_type(jb, '$.data') = 'OBJECT' THEN json_extract(jb, '$.data')::VARCHAR END AS data
  FROM b2
), t AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                 THEN try_cast(ts_text AS TIMESTAMPTZ) END AS event_time
  FROM f
), dec AS (
  SELECT *, CASE WHEN NOT obj THEN 'not_json'
                 WHEN event_id IS NULL OR event_id = '' OR event_type IS NULL OR event_type = '' THEN 'missing_field'
                 WHEN event_time IS NULL THEN 'bad_timestamp'
                 WHEN data IS NULL THEN 'bad_data'
                 WHEN event_type NOT IN ('order.created', 'order.status_changed', 'order.cancelled',
                   'inventory.stock_changed', 'inventory.low_stock', 'logistics.shipment_created',
                   'logistics.shipment_status_changed', 'logistics.shipment_out_for_delivery',
                   'logistics.shipment_delivered', 'logistics.shipment_attempted', 'logistics.shipment_returned',
                   'logistics.shipment_redirected', 'notification.created', 'events.notifications.send',
                   'analytics.aggregate_updated') THEN 'unknown_type' END AS reject_reason
  FROM t
), u AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, body) AS rn
    FROM dec WHERE reject_reason IS NULL
  ) WHERE rn = 1
)
SELECT subject, received_at, event_id, event_type, source, event_time, data,
       reject_reason IS NULL AS valid, reject_reason
FROM dec
