SELECT id, magnitude, timestamp, longitude, latitude, magnitude_category, created_at::DATE AS created_date
FROM {{stored_events}}
WHERE magnitude >= 6 AND magnitude < 10
