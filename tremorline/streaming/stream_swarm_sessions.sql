WITH paused AS (
    SELECT *, floor(longitude)::INTEGER AS cell_lon, floor(latitude)::INTEGER AS cell_lat,
           timestamp - lag(timestamp) OVER (PARTITION BY cell_lon, cell_lat ORDER BY timestamp) AS pause
    FROM {{stored_events}}
    WHERE located AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 3600000) OVER (PARTITION BY cell_lon, cell_lat ORDER BY timestamp) AS session_no
    FROM paused
)
SELECT cell_lon, cell_lat, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       max(finite_magnitude) AS max_magnitude
FROM numbered
GROUP BY cell_lon, cell_lat, session_no
HAVING events >= 3
