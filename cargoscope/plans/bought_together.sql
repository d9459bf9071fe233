WITH held AS (
  SELECT DISTINCT l.order_id, l.product_id FROM order_line l
  WHERE l.order_id IN (SELECT id FROM customer_order WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned'))
    AND l.product_id IN (SELECT id FROM product WHERE deleted_at IS NULL)
), n AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
), scored AS (
  SELECT p.*, p.shared_orders / (x.n + y.n - p.shared_orders) AS similarity
  FROM pairs p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = p.companion_id
)
SELECT product_id, companion_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, shared_orders DESC, companion_id) AS rank,
       shared_orders, similarity
FROM scored QUALIFY rank <= 5
