-- Live orders whose customer name or id contains 'mar', newest first: first page and total.
WITH m AS (
  SELECT id, customer_name, status, total_amount, created_at FROM customer_order
  WHERE deleted_at IS NULL AND (contains(lower(customer_name), 'mar') OR contains(lower(id), 'mar'))
)
SELECT *, (SELECT count(*) FROM m)::BIGINT AS total_count FROM m
ORDER BY created_at DESC, id LIMIT 20
