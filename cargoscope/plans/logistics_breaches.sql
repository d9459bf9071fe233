-- Days whose failure rate tops 20 percent (critical) or whose on-time rate lies strictly between 0 and 80 (warning).
-- open columns: message
WITH l AS (
  SELECT timezone('UTC', created_at)::DATE AS date, count(*) AS total,
         count(*) FILTER (WHERE status IN ('failed', 'returned', 'returned_to_sender')) AS failed,
         round(100.0 * count(*) FILTER (WHERE status = 'delivered') / count(*), 2) AS on_time_rate
  FROM shipment WHERE deleted_at IS NULL GROUP BY 1
)
SELECT 'logistics' AS category, 'logistics' AS type, 'failure_rate' AS metric, 100.0 * failed / total AS value,
       20.0 AS threshold, date, 'critical' AS severity, '' AS message
FROM l WHERE 100.0 * failed / total > 20
UNION ALL
SELECT 'logistics', 'logistics', 'on_time_rate', on_time_rate::DOUBLE, 80.0, date, 'warning', ''
FROM l WHERE on_time_rate > 0 AND on_time_rate < 80
