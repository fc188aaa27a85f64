SELECT network AS net, window_start, window_start + INTERVAL 6 HOURS AS window_end, count(*) AS events,
       avg(finite_magnitude) AS mean_magnitude, max(finite_magnitude) AS max_magnitude
FROM (SELECT *, date_trunc('hour', event_time) - to_hours(unnest(range(6))) AS window_start FROM {{stored_events}})
WHERE event_time IS NOT NULL
GROUP BY ALL
