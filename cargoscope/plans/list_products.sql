-- Live electronics whose name contains 'ra', most expensive first: first page and total.
WITH m AS (
  SELECT id, sku, name, category, unit_price FROM product
  WHERE deleted_at IS NULL AND category = 'electronics' AND contains(lower(name), 'ra')
)
SELECT *, (SELECT count(*) FROM m)::BIGINT AS total_count FROM m
ORDER BY unit_price DESC, id LIMIT 20
