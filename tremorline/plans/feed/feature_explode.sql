SELECT seen.snapshot_id, seen.feature_index, seen.polled_at, seen.text_id AS id FROM {{flat_features}}
