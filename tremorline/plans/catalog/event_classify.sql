SELECT id, magnitude, depth, created_at, event_datetime, magnitude_category, depth_category,
       TIMESTAMP '2024-01-31' AS processed_at
FROM {{stored_events}}
