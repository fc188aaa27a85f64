WITH delays AS (
    SELECT coalesce(net, '') AS net, epoch_us(seen.polled_at) // 1000 - timestamp AS delay
    FROM {{flat_features}}
    WHERE seen.reason IS NULL AND id <> '' AND timestamp <> 0 AND {{event_instant}} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen.polled_at, seen.snapshot_id, seen.feature_index) = 1
)
SELECT * FROM {{delay_percentiles}}
