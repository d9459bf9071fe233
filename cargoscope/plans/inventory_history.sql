-- Inventory totals of each date from the newest stock_changed envelope of every position up to its end.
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
), s AS (
  SELECT json_extract_string(data, '$.product_id') AS product_id, json_extract_string(data, '$.warehouse_id') AS warehouse_id,
         try_cast(json_extract(data, '$.quantity') AS INTEGER) AS quantity, try_cast(json_extract(data, '$.reserved') AS INTEGER) AS reserved,
         try_cast(json_extract(data, '$.available') AS INTEGER) AS available, event_time AS changed_at, event_id
  FROM u WHERE event_type = 'inventory.stock_changed'
), days AS (
  SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS date
), lim AS (
  SELECT product_id, warehouse_id, arg_min(min_threshold, id) AS min_threshold FROM stock GROUP BY ALL
), ended AS (
  SELECT d.date, s.product_id, s.warehouse_id, arg_max(struct_pack(q := s.quantity, r := s.reserved), struct_pack(a := s.changed_at, b := s.event_id)) AS l
  FROM days d JOIN s ON s.changed_at < (d.date + 1)::TIMESTAMPTZ AND s.product_id <> '' AND s.warehouse_id <> ''
  GROUP BY ALL
)
SELECT d.date, count(DISTINCT e.product_id) AS total_products, coalesce(sum(e.l.q), 0) AS total_quantity, coalesce(sum(e.l.r), 0) AS total_reserved,
       coalesce(sum(coalesce(e.l.q, 0) - coalesce(e.l.r, 0)), 0) AS total_available, count(*) FILTER (e.l.q < lim.min_threshold) AS low_stock_count
FROM days d LEFT JOIN ended e ON e.date = d.date LEFT JOIN lim ON lim.product_id = e.product_id AND lim.warehouse_id = e.warehouse_id
GROUP BY d.date
