-- Network on-time rate without each carrier, over live deliveries created in the 60 days before 2027-01-01.
WITH s AS (
  SELECT carrier_id, count(*) AS d,
         count(*) FILTER (WHERE (epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0 <= 168) AS t
  FROM shipment
  WHERE deleted_at IS NULL AND status = 'delivered'
    AND created_at >= TIMESTAMPTZ '2026-11-02 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY 1
), c AS (
  SELECT c.id AS carrier_id, coalesce(s.d, 0) AS delivered, coalesce(s.t, 0) AS on_time
  FROM carrier c LEFT JOIN s ON s.carrier_id = c.id
), tot AS (SELECT sum(delivered) AS dd, sum(on_time) AS tt FROM c), x AS (
  SELECT carrier_id, delivered::BIGINT AS delivered,
         CASE WHEN dd = 0 THEN 0.0 ELSE 100.0 * tt / dd END AS baseline,
         CASE WHEN dd - delivered = 0 THEN 0.0 ELSE 100.0 * (tt - on_time) / (dd - delivered) END AS projected
  FROM c, tot
)
SELECT *, projected - baseline AS delta,
       CASE WHEN baseline = 0 THEN 0.0 ELSE (projected - baseline) / baseline * 100 END AS delta_percent,
       'medium' AS confidence
FROM x
