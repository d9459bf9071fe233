-- 30-day revenue if one category's prices rose ten percent with unit elasticity, one row per category.
WITH o AS (
  SELECT id, total_amount FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
    AND created_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
), r AS (SELECT coalesce(sum(total_amount), 0)::DOUBLE AS rr FROM o), c AS (
  SELECT CASE WHEN p.category IS NULL OR p.category = '' THEN 'Uncategorized' ELSE p.category END AS category,
         sum(l.subtotal) AS cs
  FROM order_line l LEFT JOIN product p ON p.id = l.product_id
  WHERE l.order_id IN (SELECT id FROM o) GROUP BY 1
), t AS (SELECT sum(cs) AS al FROM c), x AS (
  SELECT category, rr AS baseline,
         rr - rr * (CASE WHEN al = 0 THEN 0.0 ELSE cs::DOUBLE / al::DOUBLE END)
            + rr * (CASE WHEN al = 0 THEN 0.0 ELSE cs::DOUBLE / al::DOUBLE END) * 1.1 * 0.9 AS projected
  FROM c, t, r
)
SELECT *, projected - baseline AS delta,
       CASE WHEN baseline = 0 THEN 0.0 ELSE (projected - baseline) / baseline * 100 END AS delta_percent,
       'low' AS confidence
FROM x
