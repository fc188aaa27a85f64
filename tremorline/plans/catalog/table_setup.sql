SELECT created_at::DATE AS created_date, count(*) AS events, count(*) FILTER (located) AS located,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       min(finite_magnitude) AS min_magnitude, max(finite_magnitude) AS max_magnitude
FROM {{stored_events}}
GROUP BY 1
