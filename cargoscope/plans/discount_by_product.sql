-- Net order lines valued at the catalogue price of their time and at the price they sold for.
WITH l AS (
  SELECT ol.product_id, ol.quantity, ol.unit_price, o.created_at, p.unit_price AS stored
  FROM order_line ol JOIN customer_order o ON o.id = ol.order_id JOIN product p ON p.id = ol.product_id
  WHERE o.deleted_at IS NULL AND o.status NOT IN ('cancelled', 'returned')
), v AS (
  SELECT *, coalesce((SELECT arg_max(d."values".unit_price, (d.at, d.id)) FROM dimension_change d
    WHERE d.table_name = 'product' AND d.op = 'update' AND d.key = l.product_id AND d."values".unit_price > 0 AND d.at <= l.created_at), stored) AS listed
  FROM l
)
SELECT product_id, sum(quantity)::BIGINT AS units, sum(quantity * listed)::DECIMAL(22,2) AS list_value,
       sum(quantity * unit_price)::DECIMAL(22,2) AS sold_value, (sum(quantity * listed) - sum(quantity * unit_price))::DECIMAL(22,2) AS discount
FROM v GROUP BY 1
