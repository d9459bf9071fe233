-- Positions covering under 30 days at the product's pace of the 30 days before 2027-01-01.
WITH d AS (
  SELECT l.product_id, sum(l.quantity) / 30.0 AS daily_demand
  FROM order_line l
  WHERE l.order_id IN (
    SELECT id FROM customer_order
    WHERE deleted_at IS NULL AND status IN ('confirmed', 'processing', 'shipped', 'delivered', 'completed')
      AND created_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00')
  GROUP BY 1
), s AS (
  SELECT s.id AS stock_id, s.product_id, s.warehouse_id, s.quantity - s.reserved AS available,
         coalesce(d.daily_demand, 0.0)::DOUBLE AS daily_demand
  FROM stock s LEFT JOIN d ON d.product_id = s.product_id
)
SELECT *, available / greatest(daily_demand, 0.01) AS days_of_cover,
       ceil(daily_demand * 37.0 * 1.2)::BIGINT AS suggested_qty
FROM s WHERE available / greatest(daily_demand, 0.01) < 30
