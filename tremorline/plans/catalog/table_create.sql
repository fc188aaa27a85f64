SELECT *, NULL::VARCHAR AS event_key, created_at AS kafka_timestamp, {{event_second}} AS event_datetime,
       {{magnitude_class}} AS magnitude_category, {{depth_class}} AS depth_category, created_at::DATE AS created_date
FROM {{first_arrivals}}
