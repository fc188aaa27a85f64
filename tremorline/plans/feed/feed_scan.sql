SELECT snapshot_id, polled_at, coalesce(strlen(body), 0) AS body_bytes,
       CASE WHEN coalesce(body, '') = '' THEN 'failed' WHEN NOT is_object THEN 'malformed'
            WHEN fetched = 0 THEN 'empty' ELSE 'ok' END AS state,
       fetched AS features
FROM {{parsed_polls}}
