-- Every live order with its lines nested in line order.
WITH l AS (
  SELECT order_id, list({'id': id, 'product_id': product_id, 'name': name, 'quantity': quantity,
                         'unit_price': unit_price, 'subtotal': subtotal}
                        ORDER BY id, product_id, name, quantity, unit_price, subtotal) AS lines
  FROM order_line GROUP BY order_id
)
SELECT o.id, o.customer_name, o.status, o.total_amount, o.created_at,
       coalesce(len(l.lines), 0)::BIGINT AS line_count, coalesce(l.lines, []) AS lines
FROM customer_order o LEFT JOIN l ON l.order_id = o.id
WHERE o.deleted_at IS NULL
