SELECT id, timestamp, magnitude, longitude, latitude
FROM {{stored_events}}
WHERE located AND event_time IS NOT NULL AND magnitude BETWEEN -2 AND 10
