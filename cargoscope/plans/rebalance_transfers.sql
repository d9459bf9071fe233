-- Best donor per understocked position among overstocked warehouses of the same product, kept when profitable.
WITH s AS (
  SELECT s.*, p.unit_price FROM stock s JOIN product p ON p.id = s.product_id AND p.deleted_at IS NULL
  WHERE s.min_threshold > 0
), pairs AS (
  SELECT a.product_id, a.id AS to_stock_id, d.id AS from_stock_id, d.quantity AS dq,
         least(greatest(d.quantity::DOUBLE - 2.0 * d.min_threshold, 0.0),
               greatest(2.0 * a.min_threshold - a.quantity::DOUBLE, 0.0)) AS tq, a.unit_price
  FROM s a JOIN s d ON d.product_id = a.product_id AND d.warehouse_id <> a.warehouse_id
  WHERE a.quantity < a.min_threshold AND d.quantity > d.min_threshold * 3.0
), e AS (
  SELECT *, tq * unit_price::DOUBLE * 0.0005 * 30.0 AS holding_savings, 50.0 + tq * 1.5 AS transfer_cost
  FROM pairs WHERE tq > 0
), r AS (
  SELECT *, holding_savings - transfer_cost AS net_benefit,
         (holding_savings - transfer_cost) / transfer_cost * 100 AS roi_pct,
         row_number() OVER (PARTITION BY product_id, to_stock_id
                            ORDER BY holding_savings - transfer_cost DESC, dq DESC, from_stock_id) AS rn
  FROM e
), k AS (
  SELECT * FROM r WHERE rn = 1 AND net_benefit > 0
)
SELECT product_id, to_stock_id, from_stock_id, tq::BIGINT AS transfer_qty, holding_savings, transfer_cost,
       net_benefit, roi_pct, count(*) OVER (PARTITION BY from_stock_id) > 1 AS donor_overcommitted
FROM k
