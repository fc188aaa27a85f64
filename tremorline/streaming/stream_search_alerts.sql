SELECT search_id, id, arrival_id, kafka_timestamp AS alerted_at, magnitude, place
FROM {{search_rows}} AS s
JOIN {{arrival_rows}} AS e ON {{matches_search}}
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY search_id, id ORDER BY arrival_id) = 1
