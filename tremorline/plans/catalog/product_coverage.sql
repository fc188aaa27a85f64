WITH pieces AS (
    SELECT id, network, trim(unnest(string_split(types, ',')), ' ') AS product,
           count(*) OVER (PARTITION BY network) AS total
    FROM {{stored_events}}
)
SELECT network AS net, product, count(DISTINCT id) AS events, events / any_value(total) AS share
FROM pieces
WHERE product <> ''
GROUP BY 1, 2
