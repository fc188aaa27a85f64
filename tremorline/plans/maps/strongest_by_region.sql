WITH rated AS (
    SELECT *, lower(trim(string_split(place, ',')[-1], ' ' || chr(9) || chr(10) || chr(13))) AS region
    FROM {{stored_rows}}
    WHERE isfinite(magnitude) AND region <> ''
)
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY magnitude DESC, timestamp DESC NULLS LAST, id))::INTEGER
           AS row_no,
       id, magnitude, timestamp, count(*) OVER (PARTITION BY region) AS region_events
FROM rated
QUALIFY row_no <= 10
