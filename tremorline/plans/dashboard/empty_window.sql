SELECT network AS net, max(created_at) AS last_stored_at, hours,
       bool_or(created_at >= TIMESTAMP '2024-01-31' - to_hours(hours)) AS has_data
FROM (SELECT network, created_at, unnest([1, 6, 24, 168]) AS hours FROM {{stored_events}})
GROUP BY ALL
