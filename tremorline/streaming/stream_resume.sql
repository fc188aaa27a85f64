SELECT id, magnitude, timestamp, updated, status, msg_offset
FROM {{first_messages}}
WHERE id NOT IN (SELECT id FROM earthquakes)
UNION ALL
SELECT id, magnitude, timestamp, updated, status, NULL FROM {{stored_rows}}
