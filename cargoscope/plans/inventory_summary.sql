-- Latest snapshot totals and mean reserved over mean quantity; every snapshot day carries the same totals.
SELECT count(DISTINCT product_id)::BIGINT AS total_products,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(reserved), 0)::BIGINT AS total_reserved,
       coalesce(sum(quantity - reserved), 0)::BIGINT AS total_available,
       count(*) FILTER (WHERE quantity < min_threshold)::BIGINT AS low_stock_count,
       CASE WHEN coalesce(sum(quantity), 0) = 0 THEN 0.0 ELSE sum(reserved)::DOUBLE / sum(quantity) END AS turnover_rate
FROM stock
