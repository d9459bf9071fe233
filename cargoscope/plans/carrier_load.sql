WITH spans AS (
  SELECT carrier_id, created_at AS since,
         CASE WHEN status IN ('delivered', 'returned', 'returned_to_sender', 'cancelled') THEN updated_at END AS until
  FROM shipment WHERE deleted_at IS NULL
), moves AS (
  SELECT carrier_id, since AS "at", 1 AS step FROM spans WHERE until IS NULL OR until > since
  UNION ALL SELECT carrier_id, until, -1 FROM spans WHERE until > since
), days AS (
  SELECT DISTINCT id AS carrier_id, unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY)) AS start FROM carrier
), moments AS (
  SELECT carrier_id, "at", sum(step) AS step, sum(sum(step)) OVER (PARTITION BY carrier_id ORDER BY "at") AS level
  FROM (SELECT * FROM moves UNION ALL SELECT carrier_id, start::TIMESTAMPTZ, 0 FROM days) GROUP BY carrier_id, "at"
), levels AS (
  SELECT carrier_id, "at"::DATE AS day, max(level) AS peak_open, arg_max(level, "at") AS open_at_end FROM moments GROUP BY 1, 2
), counts AS (
  SELECT carrier_id, "at"::DATE AS day, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed FROM moves GROUP BY 1, 2
)
SELECT d.carrier_id, d.start::DATE AS day, coalesce(c.opened, 0) AS opened, coalesce(c.closed, 0) AS closed, l.open_at_end::BIGINT AS open_at_end, l.peak_open::BIGINT AS peak_open
FROM days d JOIN levels l ON l.carrier_id = d.carrier_id AND l.day = d.start::DATE
LEFT JOIN counts c ON c.carrier_id = d.carrier_id AND c.day = d.start::DATE
