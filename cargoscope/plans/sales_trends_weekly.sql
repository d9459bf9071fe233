-- The daily sales rollup (days with a net order) summed by ISO week.
WITH s AS (
  SELECT timezone('UTC', created_at)::DATE AS date, count(*) AS n, sum(total_amount) AS rev
  FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
  GROUP BY 1
), w AS (
  SELECT strftime(date, '%G-W%V') AS period, sum(n) AS n, sum(rev) AS rev FROM s GROUP BY 1
)
SELECT period, n::BIGINT AS total_orders, rev::DECIMAL(22,2) AS total_revenue,
       CASE WHEN n = 0 THEN 0 ELSE ((((rev * 100)::HUGEINT * 2 + n) // (2 * n))::DECIMAL(22,0) * 0.01) END::DECIMAL(22,2) AS avg_order_size
FROM w
