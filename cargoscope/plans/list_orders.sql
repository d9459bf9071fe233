-- Live shipped 2026 orders of customers whose name contains 'ra', largest total first: first page and total.
WITH m AS (
  SELECT id, customer_name, status, total_amount, created_at FROM customer_order
  WHERE deleted_at IS NULL AND status = 'shipped' AND contains(lower(customer_name), 'ra')
    AND created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
)
SELECT *, (SELECT count(*) FROM m)::BIGINT AS total_count FROM m
ORDER BY total_amount DESC, id LIMIT 20
