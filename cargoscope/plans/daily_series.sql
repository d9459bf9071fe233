-- Zero-filled net revenue per day from 2026-12-02 to 2027-01-01.
WITH s AS (
  SELECT timezone('UTC', created_at)::DATE AS date, sum(total_amount) AS v FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned') GROUP BY 1
)
SELECT g.d::DATE AS date, coalesce(s.v, 0)::DECIMAL(22,2) AS value, s.v IS NOT NULL AS observed
FROM generate_series(DATE '2026-12-02', DATE '2027-01-01', INTERVAL 1 DAY) g(d)
LEFT JOIN s ON s.date = g.d::DATE
