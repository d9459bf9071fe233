-- Net orders and revenue in 2026-07-01 .. 2026-12-31 of customers new in the window versus returning.
WITH o AS (
  SELECT customer_name, total_amount, created_at,
         created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00' AS w
  FROM customer_order WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
), g AS (
  SELECT customer_name, min(created_at) >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AS new_in_window,
         count(*) FILTER (WHERE w) AS n, coalesce(sum(total_amount) FILTER (WHERE w), 0) AS rev
  FROM o GROUP BY 1
)
SELECT new_in_window, count(*)::BIGINT AS customers, sum(n)::BIGINT AS orders_in_window,
       sum(rev)::DECIMAL(22,2) AS revenue_in_window
FROM g WHERE n > 0 GROUP BY 1
