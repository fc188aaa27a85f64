-- The first acceptable message of each id.
SELECT *
FROM {{message_decode}}
WHERE NOT {{is_refused}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset) = 1
