SELECT id, longitude, latitude, place, magnitude, depth,
       if(finite_magnitude > 0, 15 * sqrt(finite_magnitude / max(finite_magnitude) OVER ()), 0) AS marker_size,
       (finite_magnitude - min(finite_magnitude) OVER ())
       / nullif(max(finite_magnitude) OVER () - min(finite_magnitude) OVER (), 0) AS color_value
FROM {{stored_events}}
WHERE located
