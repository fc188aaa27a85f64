SELECT network AS net, event_time::DATE AS event_date, count(*) AS events,
       sum(pow(10, 1.5 * magnitude + 4.8)) AS energy_joules,
       sum(energy_joules) OVER (PARTITION BY network ORDER BY event_date) AS cumulative_joules
FROM {{stored_events}}
WHERE event_time IS NOT NULL AND magnitude BETWEEN -2 AND 10
GROUP BY network, event_date
