WITH newest AS (
    SELECT *, coalesce({{revision_number}}, -1) AS revision
    FROM {{arrival_rows}}
    WHERE NOT {{is_refused}}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision DESC, arrival_id) = 1
), before AS (
    SELECT id, created_at AS stored_at, coalesce({{revision_number}}, -1) AS stored_revision FROM {{stored_rows}}
), changes AS (
    SELECT newest.* EXCLUDE (arrival_id, kafka_timestamp, revision), coalesce(stored_at, kafka_timestamp) AS created_at,
           if(stored_at IS NULL, 'inserted', 'updated') AS action
    FROM newest LEFT JOIN before USING (id)
    WHERE stored_at IS NULL OR revision > stored_revision
)
SELECT * FROM changes
UNION ALL
SELECT *, 'kept' FROM {{stored_rows}} WHERE id NOT IN (SELECT id FROM changes)
