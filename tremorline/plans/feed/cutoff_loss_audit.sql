SELECT id, count(*) AS sightings, min(seen.polled_at) AS first_seen_at, max(seen.polled_at) AS last_seen_at,
       max(magnitude) FILTER (json_exists(seen.feature, '$.properties.mag')) AS max_magnitude
FROM {{flat_features}}
WHERE seen.reason IS NULL AND id <> ''
GROUP BY id
HAVING NOT bool_or(seen.is_fresh)
