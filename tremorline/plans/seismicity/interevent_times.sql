WITH gaps AS (
    SELECT network, (timestamp - lag(timestamp) OVER (PARTITION BY network ORDER BY timestamp)) / 1000 AS wait
    FROM {{stored_events}}
    WHERE event_time >= TIMESTAMP '2024-01-01' AND event_time < TIMESTAMP '2024-01-31'
)
SELECT network AS net, count(*) AS waits, avg(wait) AS mean_s, median(wait) AS median_s, max(wait) AS max_s,
       stddev_pop(wait) / nullif(mean_s, 0) AS variation
FROM gaps
WHERE wait IS NOT NULL
GROUP BY network
