SELECT *
FROM (
    SELECT id,
           unnest([
               if(magnitude BETWEEN -2 AND 10, NULL, 'magnitude'),
               if(depth BETWEEN -10 AND 800, NULL, 'depth'),
               if(located, NULL, 'position'),
               if(longitude = 0 AND latitude = 0, 'default_position', NULL),
               if(timestamp <> 0, NULL, 'no_time'),
               if(timestamp > epoch_us(created_at) // 1000, 'future_time', NULL)
           ]) AS rule,
           net
    FROM {{stored_events}}
)
WHERE rule IS NOT NULL
