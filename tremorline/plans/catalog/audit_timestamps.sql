SELECT arrival_id, id, kafka_timestamp, TIMESTAMP '2024-01-31' AS processed_at, TIMESTAMP '2024-01-31' AS created_at
FROM {{arrival_rows}}
