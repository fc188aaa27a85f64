SELECT * EXCLUDE (seen), seen.polled_at AS created_at
FROM {{flat_features}}
WHERE seen.reason IS NULL AND id <> '' AND NOT {{is_refused}} AND id NOT IN (SELECT id FROM earthquakes)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen.polled_at, seen.snapshot_id, seen.feature_index) = 1
