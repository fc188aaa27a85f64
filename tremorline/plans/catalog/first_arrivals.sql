-- The first acceptable arrival of each id, as the row that it would be stored as.
SELECT * EXCLUDE (arrival_id, kafka_timestamp), kafka_timestamp AS created_at
FROM {{arrival_rows}}
WHERE NOT {{is_refused}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_id) = 1
