-- Units, revenue, distinct orders and daily demand per product over 2026 orders in the shipped-side statuses.
WITH o AS (
  SELECT id FROM customer_order
  WHERE deleted_at IS NULL
    AND status IN ('confirmed', 'processing', 'shipped', 'delivered', 'completed')
    AND created_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
)
SELECT product_id, max(name) AS name, sum(quantity)::BIGINT AS units_sold,
       sum(subtotal)::DECIMAL(22,2) AS revenue, count(DISTINCT order_id)::BIGINT AS order_count,
       sum(quantity)::DOUBLE / 365 AS daily_demand
FROM order_line WHERE order_id IN (SELECT id FROM o)
GROUP BY product_id
