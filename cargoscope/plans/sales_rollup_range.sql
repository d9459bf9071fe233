-- Daily net sales between 2026-04-01 and 2026-06-30 in date order.
WITH s AS (
  SELECT timezone('UTC', created_at)::DATE AS date, count(*) AS n, sum(total_amount) AS rev
  FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
  GROUP BY 1
)
SELECT date, n::BIGINT AS total_orders, rev::DECIMAL(22,2) AS total_revenue,
       ((((rev * 100)::HUGEINT * 2 + n) // (2 * n))::DECIMAL(22,0) * 0.01)::DECIMAL(22,2) AS avg_order_size
FROM s WHERE date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
ORDER BY date
