-- Seven-day promotion revenue at uplifts 1.1, 1.25 and 1.5 from the pace of the 30 days before 2027-01-01.
WITH r AS (
  SELECT coalesce(sum(total_amount), 0)::DOUBLE AS rr FROM customer_order
  WHERE deleted_at IS NULL AND status NOT IN ('cancelled', 'returned')
    AND created_at >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND created_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'
), m AS (SELECT unnest([1.1, 1.25, 1.5])::DOUBLE AS multiplier), x AS (
  SELECT multiplier, rr / 30 * 7 AS baseline, rr / 30 * 7 * multiplier AS projected FROM r, m
)
SELECT *, projected - baseline AS delta,
       CASE WHEN baseline = 0 THEN 0.0 ELSE (projected - baseline) / baseline * 100 END AS delta_percent,
       'low' AS confidence
FROM x
