SELECT * EXCLUDE (id_is_text) FROM {{decoded_messages}}
