SELECT id, magnitude, place, timestamp, longitude, latitude, depth
FROM {{stored_rows}}
WHERE magnitude >= 4 AND magnitude < 6
