WITH delays AS (
    SELECT network AS net, created_at::DATE AS created_date, epoch_us(created_at) // 1000 - timestamp AS delay
    FROM {{stored_events}}
    WHERE event_time IS NOT NULL
)
SELECT * FROM {{delay_percentiles}}
