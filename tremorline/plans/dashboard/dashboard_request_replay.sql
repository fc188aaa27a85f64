WITH requests AS (
    SELECT DISTINCT request_id, if(time_range > 0, epoch_us(requested_at), NULL) AS end_us,
           end_us - time_range * 3600000000 AS start_us
    FROM dashboard_requests
)
SELECT request_id, count(id) AS total, greatest(total - 1000, 0) AS hidden, avg(finite_magnitude) AS mean_magnitude,
       max(finite_magnitude) AS max_magnitude, total > 0 AS has_data
FROM requests
LEFT JOIN {{stored_events}} ON epoch_us(created_at) BETWEEN start_us AND end_us
GROUP BY request_id
