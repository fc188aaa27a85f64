SELECT id, count(*) OVER (PARTITION BY id) AS messages, msg_offset, coalesce({{revision_number}}, -1) AS revision,
       magnitude, longitude, latitude, depth, status
FROM {{decoded_messages}}
WHERE id_is_text AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision DESC, msg_offset) = 1
