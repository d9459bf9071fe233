-- Every order's stored total against the sum of quantity times unit price over its lines.
WITH l AS (
  SELECT order_id, sum(quantity * unit_price) AS s, count(*) AS n FROM order_line GROUP BY 1
)
SELECT o.id AS order_id, o.total_amount AS old_total,
       coalesce(l.s, o.total_amount)::DECIMAL(22,2) AS new_total,
       o.total_amount <> coalesce(l.s, o.total_amount) AS changed,
       coalesce(l.n, 0)::BIGINT AS line_count
FROM customer_order o LEFT JOIN l ON l.order_id = o.id
