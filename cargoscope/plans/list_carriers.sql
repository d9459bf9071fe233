SELECT id, name, type, cost_per_km, count(*) OVER () AS total_count
FROM carrier WHERE is_active ORDER BY cost_per_km, id LIMIT 20
