-- Revenue, units and distinct net orders by product category and calendar month.
SELECT CASE WHEN p.category IS NULL OR p.category = '' THEN 'Uncategorized' ELSE p.category END AS category,
       date_trunc('month', timezone('UTC', o.created_at))::DATE AS month,
       sum(l.subtotal)::DECIMAL(22,2) AS revenue, sum(l.quantity)::BIGINT AS units,
       count(DISTINCT o.id)::BIGINT AS orders
FROM order_line l
JOIN customer_order o ON o.id = l.order_id
LEFT JOIN product p ON p.id = l.product_id
WHERE o.deleted_at IS NULL AND o.status NOT IN ('cancelled', 'returned')
GROUP BY 1, 2
