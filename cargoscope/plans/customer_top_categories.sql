-- Each customer's five best product categories by net-order revenue.
WITH l AS (
  SELECT o.customer_name,
         CASE WHEN p.category IS NULL OR p.category = '' THEN 'Uncategorized' ELSE p.category END AS category,
         l.subtotal, l.quantity
  FROM order_line l JOIN customer_order o ON o.id = l.order_id
  LEFT JOIN product p ON p.id = l.product_id
  WHERE o.deleted_at IS NULL AND o.status NOT IN ('cancelled', 'returned')
), g AS (
  SELECT customer_name, category, sum(subtotal)::DECIMAL(22,2) AS revenue, sum(quantity)::BIGINT AS units
  FROM l GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_name ORDER BY revenue DESC, category ASC)::INTEGER AS rank FROM g
)
SELECT * FROM r WHERE rank <= 5
