SELECT id, magnitude, place, timestamp, longitude, latitude, depth
FROM {{stored_rows}}
WHERE timestamp >= epoch_ms(TIMESTAMP '2024-01-10') AND timestamp < epoch_ms(TIMESTAMP '2024-01-17')
