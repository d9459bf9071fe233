-- Current stock totals stamped on each day from 2026-10-03 to 2027-01-01.
WITH t AS (
  SELECT count(DISTINCT product_id)::BIGINT AS total_products,
         coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
         coalesce(sum(reserved), 0)::BIGINT AS total_reserved,
         coalesce(sum(quantity - reserved), 0)::BIGINT AS total_available,
         count(*) FILTER (WHERE quantity < min_threshold)::BIGINT AS low_stock_count
  FROM stock
)
SELECT d::DATE AS date, t.* FROM t, generate_series(DATE '2026-10-03', DATE '2027-01-01', INTERVAL 1 DAY) g(d)
