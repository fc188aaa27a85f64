WITH kept AS (
    SELECT id, timestamp, seen.polled_at AS created_at
    FROM {{flat_features}}
    WHERE seen.reason IS NULL AND seen.is_fresh AND NOT {{is_refused}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen.polled_at, seen.snapshot_id, seen.feature_index) = 1
), shown AS (
    SELECT * FROM kept WHERE created_at >= TIMESTAMP '2024-01-24' ORDER BY timestamp DESC NULLS FIRST, id LIMIT 1000
)
SELECT date_trunc('hour', {{event_instant}}) AS hour, count(*) AS events FROM shown WHERE hour IS NOT NULL GROUP BY 1
