WITH shown AS (
    SELECT *, row_number() OVER (PARTITION BY hours ORDER BY timestamp DESC NULLS FIRST, id) AS row_no
    FROM (SELECT *, max(created_at) OVER () AS as_of, unnest([1, 6, 24, 168]) AS hours FROM {{stored_events}})
    WHERE created_at >= as_of - to_hours(hours)
    QUALIFY row_no <= 1000
)
SELECT hours, as_of, count(id) AS total, avg(finite_magnitude) AS mean_magnitude,
       max(finite_magnitude) AS max_magnitude, count(*) FILTER (located) AS mapped,
       count(DISTINCT date_trunc('hour', event_time)) AS active_hours, arg_min(id, row_no) AS first_id
FROM (SELECT unnest([1, 6, 24, 168]) AS hours) LEFT JOIN shown USING (hours)
GROUP BY ALL
