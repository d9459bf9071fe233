-- Violations per key and constraint rule over the raw tables.
SELECT 'order_line_bad_quantity' AS rule, count(*) FILTER (WHERE quantity <= 0)::BIGINT AS violations FROM order_line
UNION ALL SELECT 'order_line_bad_price', count(*) FILTER (WHERE unit_price <= 0) FROM order_line
UNION ALL SELECT 'order_line_unknown_product', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.id = order_line.product_id)) FROM order_line
UNION ALL SELECT 'order_line_orphan', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_order o WHERE o.id = order_line.order_id)) FROM order_line
UNION ALL SELECT 'order_bad_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN
  ('pending', 'confirmed', 'processing', 'shipped', 'delivered', 'completed', 'cancelled', 'returned')) FROM customer_order
UNION ALL SELECT 'product_duplicate_live_sku', count(*) FROM product p
  WHERE deleted_at IS NULL AND (SELECT count(*) FROM product q WHERE q.deleted_at IS NULL AND q.sku = p.sku) > 1
UNION ALL SELECT 'stock_bad_levels', count(*) FILTER (WHERE reserved < 0 OR reserved > quantity) FROM stock
UNION ALL SELECT 'movement_negative_quantity', count(*) FILTER (WHERE quantity < 0) FROM stock_movement
UNION ALL SELECT 'movement_bad_type', count(*) FILTER (WHERE type IS NULL OR type NOT IN
  ('reserve', 'release', 'inbound', 'outbound', 'adjustment')) FROM stock_movement
UNION ALL SELECT 'shipment_orphan_order', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM customer_order o WHERE o.id = shipment.order_id)) FROM shipment
UNION ALL SELECT 'shipment_bad_phone', count(*) FILTER (WHERE recipient.phone <> ''
  AND NOT (starts_with(recipient.phone, '+') AND length(recipient.phone) >= 6)) FROM shipment
UNION ALL SELECT 'shipment_bad_email', count(*) FILTER (WHERE recipient.email <> ''
  AND NOT (contains(recipient.email, '@') AND contains(recipient.email, '.'))) FROM shipment
UNION ALL SELECT 'shipment_delivered_without_time', count(*) FILTER (WHERE status = 'delivered' AND delivered_at IS NULL) FROM shipment
