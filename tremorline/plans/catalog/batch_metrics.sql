WITH judged AS (
    SELECT *, {{is_refused}} AS is_refused,
           row_number() OVER (PARTITION BY id, is_refused ORDER BY arrival_id) = 1
           AND NOT is_refused AND id NOT IN (SELECT id FROM earthquakes) AS is_written
    FROM {{arrival_rows}}
)
SELECT time_bucket(INTERVAL 30 SECONDS, kafka_timestamp) AS slot_start, count(*) AS received,
       count(*) FILTER (is_refused) AS refused, count(*) FILTER (is_written) AS written,
       received - refused - written AS skipped
FROM judged
GROUP BY 1
