SELECT id, magnitude, place, timestamp, longitude, latitude, depth,
       magnitude_category, depth_category, event_datetime, created_at
FROM {{stored_events}}
