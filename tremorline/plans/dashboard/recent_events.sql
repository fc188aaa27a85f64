SELECT hours, row_no, id, magnitude, place, timestamp, longitude, latitude, depth,
       magnitude_category, depth_category, event_datetime, created_at
FROM {{lookback_rows}}
WHERE row_no <= 1000
