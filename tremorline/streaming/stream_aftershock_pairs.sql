WITH events AS (
    SELECT * FROM {{stored_events}} WHERE located AND event_time IS NOT NULL
)
SELECT a.id AS shock_id, b.id, b.magnitude, b.timestamp - a.timestamp AS delay_ms, {{great_circle_km}} AS distance_km
FROM events AS a
JOIN events AS b ON b.timestamp BETWEEN a.timestamp + 1 AND a.timestamp + 3600000
WHERE a.magnitude BETWEEN 6 AND 10 AND distance_km <= 100
