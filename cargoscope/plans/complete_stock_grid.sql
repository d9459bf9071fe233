-- Zero stock rows for live product and warehouse pairs that have no position.
SELECT DISTINCT p.id AS product_id, w.id AS warehouse_id, 0 AS quantity, 0 AS reserved, 0 AS min_threshold
FROM product p, warehouse w
WHERE p.deleted_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM stock s WHERE s.product_id = p.id AND s.warehouse_id = w.id)
