SELECT msg_offset, event_key, kafka_timestamp, octet_length(value)::INTEGER AS value_bytes, id, updated
FROM {{message_decode}} JOIN quake_messages USING (msg_offset)
