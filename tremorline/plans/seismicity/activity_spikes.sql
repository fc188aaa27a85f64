WITH hourly AS (
    SELECT floor(longitude)::INTEGER AS cell_lon, floor(latitude)::INTEGER AS cell_lat,
           date_trunc('hour', event_time) AS hour, count(*) AS events
    FROM {{stored_events}}
    WHERE located AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       coalesce(sum(events) OVER (
           PARTITION BY cell_lon, cell_lat ORDER BY hour
           RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
       ), 0)::BIGINT AS prior_events,
       events >= 3 AND events * 168 >= prior_events * 5 AS spike
FROM hourly
