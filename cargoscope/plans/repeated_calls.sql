-- Calls whose type occurs at least three times among the session's last eight calls.
WITH o AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, props) AS prev_ts
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL 3 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, props
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM o
), p AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, session ORDER BY ts, event_id, event_type, props) AS pos FROM s
), c AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, session, event_type ORDER BY pos RANGE BETWEEN 7 PRECEDING AND CURRENT ROW) AS repeats
  FROM p
)
SELECT event_id, user_id, timezone('UTC', ts) AS ts, event_type, repeats::INTEGER AS repeats FROM c WHERE repeats >= 3 AND event_type IS NOT NULL
