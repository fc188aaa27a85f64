SELECT * EXCLUDE (msg_offset, event_key, kafka_timestamp), event_key, kafka_timestamp,
       {{event_second}} AS event_datetime,
       {{magnitude_class}} AS magnitude_category, {{depth_class}} AS depth_category
FROM {{first_messages}}
