-- Stock positions with the least available first: first page and total.
SELECT id, product_id, warehouse_id, quantity, reserved, quantity - reserved AS available,
       (SELECT count(*) FROM stock)::BIGINT AS total_count
FROM stock ORDER BY quantity - reserved, id LIMIT 20
