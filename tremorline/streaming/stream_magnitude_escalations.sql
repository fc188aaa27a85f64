WITH reports AS (
    SELECT DISTINCT arrival_id, id, {{magnitude_class}} AS magnitude_category, magnitude, kafka_timestamp
    FROM {{arrival_rows}}
    WHERE id <> '' AND isfinite(magnitude)
)
SELECT arrival_id, id, arg_max(magnitude_category, magnitude) OVER earlier AS previous_category,
       magnitude_category, magnitude, kafka_timestamp
FROM reports
WINDOW earlier AS (PARTITION BY id ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY magnitude > max(magnitude) OVER earlier AND magnitude_category <> previous_category
