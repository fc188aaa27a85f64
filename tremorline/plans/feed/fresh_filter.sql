SELECT snapshot_id, feature_index, id, timestamp, magnitude
FROM {{feature_flatten}}
WHERE timestamp >= epoch_ms(TIMESTAMP '2024-01-24')
