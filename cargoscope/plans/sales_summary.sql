-- Revenue, order count and average order value of net orders from 2025-01-01 to 2026-12-31.
WITH s AS (
  SELECT timezone('UTC', created_at)::DATE AS date, count(*) AS n, sum(total_amount) AS rev
  FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
  GROUP BY 1
)
SELECT coalesce(sum(rev), 0)::DECIMAL(22,2) AS total_revenue,
       coalesce(sum(n), 0)::BIGINT AS order_count,
       CASE WHEN coalesce(sum(n), 0) = 0 THEN 0.0 ELSE sum(rev)::DOUBLE / sum(n) END AS avg_order_value
FROM s WHERE date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
