-- Every lane priced with every active carrier, rounded half away from zero in exact integers.
WITH q AS (
  SELECT l.id AS lane_id, c.id AS carrier_id, origin, destination, c.name AS carrier_name, distance_km,
         (distance_km * 10)::BIGINT AS d, (cost_per_km * 100)::BIGINT AS c, CASE type WHEN 'air' THEN 800 WHEN 'sea' THEN 30 ELSE 80 END AS v
  FROM lane l, carrier c WHERE is_active
)
SELECT lane_id, carrier_id, origin, destination, carrier_name, distance_km,
       (((d * c + 5) // 10)::DECIMAL(20,0) * 0.01)::DECIMAL(22,2) AS cost,
       (((2 * d * 10 + v) // (2 * v))::DECIMAL(20,0) * 0.01)::DECIMAL(22,2) AS duration_h
FROM q
