-- Count and revenue of live orders per status plus a grand total with status NULL.
SELECT status, count(*)::BIGINT AS order_count, sum(total_amount)::DECIMAL(22,2) AS revenue
FROM customer_order WHERE deleted_at IS NULL GROUP BY status
UNION ALL
SELECT NULL, count(*)::BIGINT, coalesce(sum(total_amount), 0)::DECIMAL(22,2)
FROM customer_order WHERE deleted_at IS NULL
