SELECT id, place,
       coalesce(printf('%.1f', finite_magnitude), 'N/A') AS magnitude_text,
       coalesce(printf('%.1f km', finite_depth), 'N/A') AS depth_text,
       coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S'), 'N/A') AS time_text
FROM {{stored_events}}
