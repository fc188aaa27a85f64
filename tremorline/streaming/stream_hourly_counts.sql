WITH firsts AS (
    SELECT arg_min_null(timestamp, msg_offset) AS timestamp
    FROM {{decoded_messages}}
    WHERE id_is_text AND id <> ''
    GROUP BY id
)
SELECT date_trunc('hour', {{event_instant}}) AS hour, count(*) AS events FROM firsts WHERE hour IS NOT NULL GROUP BY 1
