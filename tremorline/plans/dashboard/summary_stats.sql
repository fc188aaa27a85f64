SELECT hours, count(id) AS total, avg(finite_magnitude) AS mean_magnitude, max(finite_magnitude) AS max_magnitude,
       total > 0 AS has_data
FROM (SELECT unnest([0, 1, 6, 24, 168]) AS hours)
LEFT JOIN {{stored_events}} ON hours = 0 OR created_at >= TIMESTAMP '2024-01-31' - to_hours(hours)
GROUP BY hours
