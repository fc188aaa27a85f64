SELECT snapshot_id, feature_index, updated, tz FROM {{feature_flatten}}
