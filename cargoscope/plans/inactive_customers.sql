-- Customers whose newest net order is more than 180 days before 2027-01-01.
WITH g AS (
  SELECT customer_name, max(created_at) AS last_order, count(*)::BIGINT AS order_count,
         sum(total_amount)::DECIMAL(22,2) AS revenue
  FROM customer_order WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
  GROUP BY 1
)
SELECT *, trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_order)) / 86400000000.0)::BIGINT AS days_inactive
FROM g WHERE last_order < TIMESTAMPTZ '2026-07-05 00:00:00+00'
