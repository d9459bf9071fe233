-- Delivered shipments within 72 hours; the share is rounded half up in exact integers.
WITH d AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE date_diff('microsecond', created_at, updated_at) <= 72 * 3600000000) AS ok
  FROM shipment WHERE deleted_at IS NULL AND status = 'delivered'
)
SELECT n AS total_delivered, ok AS on_time, n - ok AS late,
       CASE WHEN n = 0 THEN 0.0 ELSE ((20000 * ok + n) // (2 * n)) / 100.0 END::DOUBLE AS on_time_pct FROM d
