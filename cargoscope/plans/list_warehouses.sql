SELECT id, name, address, created_at, count(*) OVER () AS total_count
FROM warehouse WHERE is_active ORDER BY name, id LIMIT 20
