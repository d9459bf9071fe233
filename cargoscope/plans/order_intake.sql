-- Every submitted order validated with its lines: first failing check, item count and accepted total.
WITH p AS (SELECT DISTINCT id FROM product WHERE deleted_at IS NULL), l AS (
  SELECT l.order_id, count(*) AS n,
         count(*) FILTER (WHERE p.id IS NULL) AS unknown,
         count(*) FILTER (WHERE l.name IS NULL OR trim(l.name) = '' OR l.quantity <= 0 OR l.unit_price <= 0) AS bad,
         sum(l.quantity * l.unit_price) AS total
  FROM order_line l LEFT JOIN p ON p.id = l.product_id GROUP BY 1
), c AS (
  SELECT o.id AS order_id,
         CASE WHEN NOT coalesce(regexp_full_match(o.customer_name, '[A-Za-zÀ-ÖØ-öø-ɏ][A-Za-zÀ-ÖØ-öø-ɏ ''.\-]{1,99}'), false) THEN 'invalid_name'
              WHEN coalesce(l.n, 0) = 0 THEN 'no_items'
              WHEN l.unknown > 0 THEN 'unknown_product'
              WHEN l.bad > 0 THEN 'invalid_item' END AS reject_reason,
         coalesce(l.n, 0)::BIGINT AS item_count, l.total
  FROM customer_order o LEFT JOIN l ON l.order_id = o.id
)
SELECT order_id, reject_reason IS NULL AS accepted, reject_reason, item_count,
       CASE WHEN reject_reason IS NULL THEN total END::DECIMAL(22,2) AS total_amount
FROM c
