WITH reports AS (
    SELECT * FROM {{stored_events}} WHERE located AND event_time IS NOT NULL AND net <> ''
)
SELECT a.id AS id_a, b.id AS id_b, abs(a.timestamp - b.timestamp) AS gap_ms, {{great_circle_km}} AS distance_km
FROM reports AS a
JOIN reports AS b ON b.timestamp BETWEEN a.timestamp - 16000 AND a.timestamp + 16000
WHERE a.id < b.id AND a.net <> b.net AND distance_km <= 100
