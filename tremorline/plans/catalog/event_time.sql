SELECT id, event_time, event_datetime, date_trunc('hour', event_time) AS hour FROM {{stored_events}}
