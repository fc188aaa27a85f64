SELECT 'plain' AS box, id, magnitude, place, timestamp, longitude, latitude, depth
FROM {{stored_rows}}
WHERE longitude BETWEEN -60 AND -20 AND latitude BETWEEN 10 AND 45
UNION ALL
SELECT 'dateline', id, magnitude, place, timestamp, longitude, latitude, depth
FROM {{stored_rows}}
WHERE abs(longitude) BETWEEN 170 AND 180 AND latitude BETWEEN -40 AND 60
