WITH parted AS (SELECT *, [floor(longitude), floor(latitude)]::INTEGER[] AS part FROM {{stored_events}} WHERE located)
SELECT part[1] AS cell_lon, part[2] AS cell_lat, * EXCLUDE (part) FROM {{frequency_law}}
