SELECT date_trunc('hour', event_time) AS hour, count(*) AS events
FROM {{stored_events}}
WHERE event_time IS NOT NULL
GROUP BY 1
