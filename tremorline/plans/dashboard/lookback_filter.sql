SELECT id, magnitude, place, timestamp, longitude, latitude, depth, created_at
FROM {{stored_rows}}
WHERE created_at >= TIMESTAMP '2024-01-30'
