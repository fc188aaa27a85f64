SELECT nullif(id, '') AS event_key, * EXCLUDE (seen), seen.polled_at AS published_at
FROM {{flat_features}}
WHERE seen.reason IS NULL AND seen.is_fresh
