SELECT id, seen.snapshot_id, seen.polled_at, magnitude, place, timestamp
FROM {{flat_features}}
WHERE seen.reason IS NULL AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen.polled_at, seen.snapshot_id, seen.feature_index) = 1
