-- Stock totals overall, per existing warehouse and per category of live products.
SELECT 'total' AS level, NULL::VARCHAR AS group_key,
       sum(quantity)::BIGINT AS sum_quantity, sum(reserved)::BIGINT AS sum_reserved,
       sum(quantity - reserved)::BIGINT AS sum_available,
       (SELECT count(*) FROM product WHERE deleted_at IS NULL)::BIGINT AS product_count,
       (SELECT count(*) FROM warehouse)::BIGINT AS warehouse_count,
       count(*) FILTER (WHERE min_threshold > 0 AND quantity - reserved < min_threshold)::BIGINT AS low_count
FROM stock
UNION ALL
SELECT 'warehouse', warehouse_id, sum(quantity)::BIGINT, sum(reserved)::BIGINT, sum(quantity - reserved)::BIGINT,
       count(DISTINCT product_id)::BIGINT, NULL::BIGINT, NULL::BIGINT
FROM stock WHERE warehouse_id IN (SELECT id FROM warehouse) GROUP BY warehouse_id
UNION ALL
SELECT 'category', p.category, sum(s.quantity)::BIGINT, sum(s.reserved)::BIGINT, sum(s.quantity - s.reserved)::BIGINT,
       count(DISTINCT s.product_id)::BIGINT, NULL::BIGINT, NULL::BIGINT
FROM stock s JOIN product p ON p.id = s.product_id AND p.deleted_at IS NULL GROUP BY p.category
