-- The stored table with the terms that most statements need.
SELECT *,
       coalesce(net, '') AS network,
       {{event_instant}} AS event_time,
       {{event_second}} AS event_datetime,
       {{magnitude_class}} AS magnitude_category,
       {{depth_class}} AS depth_category,
       if(isfinite(magnitude), magnitude, NULL) AS finite_magnitude,
       if(isfinite(depth), depth, NULL) AS finite_depth,
       coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90, false) AS located
FROM {{stored_rows}}
