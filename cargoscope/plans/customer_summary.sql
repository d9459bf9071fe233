-- Customers with a net order in 2026-07-01 .. 2026-12-31: history, totals and window activity.
WITH o AS (
  SELECT customer_name, total_amount, created_at,
         created_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00' AS w
  FROM customer_order WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
), g AS (
  SELECT customer_name, min(created_at) AS first_order, max(created_at) AS last_order,
         count(*)::BIGINT AS order_count, sum(total_amount)::DECIMAL(22,2) AS revenue,
         count(*) FILTER (WHERE w)::BIGINT AS orders_in_window,
         coalesce(sum(total_amount) FILTER (WHERE w), 0)::DECIMAL(22,2) AS revenue_in_window
  FROM o GROUP BY 1
)
SELECT customer_name, first_order, last_order, order_count, revenue,
       revenue::DOUBLE / order_count AS avg_order_value, orders_in_window, revenue_in_window,
       first_order >= TIMESTAMPTZ '2026-07-01 00:00:00+00' AS new_in_window
FROM g WHERE orders_in_window > 0
