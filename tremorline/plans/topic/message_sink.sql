SELECT arrival_id AS msg_offset, nullif(id, '') AS event_key, id, updated, kafka_timestamp
FROM {{arrival_rows}}
