WITH topic AS (
    SELECT id, count(*) AS sent, max({{revision_number}}) AS topic_revision
    FROM {{decoded_messages}}
    WHERE id_is_text
    GROUP BY id
), kept AS (
    SELECT id, created_at, {{revision_number}} AS stored_revision FROM {{stored_rows}}
)
SELECT id, coalesce(sent, 0) AS messages, topic_revision, stored_revision,
       CASE WHEN created_at IS NULL THEN 'missing' WHEN sent IS NULL THEN 'table_only'
            WHEN topic_revision > stored_revision OR (topic_revision IS NOT NULL AND stored_revision IS NULL)
            THEN 'stale'
            ELSE 'current' END AS state
FROM topic FULL JOIN kept USING (id)
