-- June 2026 outbound ledger rows, largest quantity first: first page and total.
WITH m AS (
  SELECT id, stock_id, type, quantity, created_at FROM stock_movement
  WHERE type = 'outbound'
    AND created_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT *, (SELECT count(*) FROM m)::BIGINT AS total_count FROM m
ORDER BY quantity DESC, id LIMIT 20
