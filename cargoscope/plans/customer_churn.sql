-- Churn risk per customer from the median gap between net orders, as of 2027-01-01.
WITH o AS (
  SELECT customer_name, total_amount, created_at FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
), g AS (
  SELECT customer_name,
         (epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY customer_name ORDER BY created_at))) / 86400000000.0 AS gap
  FROM o
), med AS (
  SELECT customer_name, quantile_cont(gap, 0.5) AS m FROM g WHERE gap IS NOT NULL GROUP BY 1
), b AS (
  SELECT customer_name, sum(total_amount)::DECIMAL(22,2) AS lifetime_value, count(*)::BIGINT AS order_count,
         avg(total_amount::DOUBLE) AS aov, min(created_at) AS first_order, max(created_at) AS last_order
  FROM o GROUP BY 1
), j AS (
  SELECT b.*, coalesce(med.m, 0.0)::DOUBLE AS median_gap_days,
         trunc((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_order)) / 86400000000.0)::BIGINT AS days_since_last
  FROM b LEFT JOIN med USING (customer_name)
)
SELECT *, CASE WHEN median_gap_days = 0 THEN 0.0
               ELSE least(greatest(1 - exp(-days_since_last / median_gap_days / 2), 0.0), 1.0) END AS churn_risk_score,
       first_order > TIMESTAMPTZ '2026-10-03 00:00:00+00' AS is_new
FROM j
