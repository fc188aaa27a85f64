SELECT seen.snapshot_id, seen.feature_index, * EXCLUDE (seen) FROM {{flat_features}} WHERE seen.reason IS NULL
