SELECT seen.snapshot_id, seen.feature_index, seen.text_id AS id, seen.reason
FROM {{flat_features}}
WHERE seen.reason IS NOT NULL
