SELECT snapshot_id, feature_index, longitude, latitude, depth FROM {{feature_flatten}}
