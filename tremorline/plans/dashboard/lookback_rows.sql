-- All events of each lookback, numbered from the newest.
SELECT *, (row_number() OVER (PARTITION BY hours ORDER BY timestamp DESC NULLS FIRST, id))::INTEGER AS row_no
FROM (SELECT unnest([1, 6, 24, 168]) AS hours, * FROM {{stored_events}})
WHERE created_at >= TIMESTAMP '2024-01-31' - to_hours(hours)
