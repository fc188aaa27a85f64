WITH texts AS (
    SELECT msg_offset, key, make_timestamp(epoch_us(timestamp)) AS sent_at, try(decode(value)) AS payload
    FROM quake_messages
), documents AS (
    SELECT *, if(json_valid(payload), payload, 'null') AS doc FROM texts
)
SELECT
    msg_offset,
    decode(key) AS event_key,
    doc ->> '$.id' AS id,
    CASE WHEN json_type(doc, '$.magnitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> '$.magnitude' AS DOUBLE) END AS magnitude,
    doc ->> '$.place' AS place,
    CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(doc ->> '$.timestamp' AS BIGINT) END AS timestamp,
    CASE WHEN json_type(doc, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> '$.longitude' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(doc, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> '$.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(doc, '$.depth') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> '$.depth' AS DOUBLE) END AS depth,
    doc ->> '$.mag_type' AS mag_type,
    CASE WHEN json_type(doc, '$.nst') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(doc ->> '$.nst' AS INT) END AS nst,
    CASE WHEN json_type(doc, '$.gap') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> '$.gap' AS DOUBLE) END AS gap,
    CASE WHEN json_type(doc, '$.dmin') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> '$.dmin' AS DOUBLE) END AS dmin,
    CASE WHEN json_type(doc, '$.rms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> '$.rms' AS DOUBLE) END AS rms,
    doc ->> '$.net' AS net,
    doc ->> '$.updated' AS updated,
    doc ->> '$.tz' AS tz,
    doc ->> '$.url' AS url,
    doc ->> '$.detail' AS detail,
    CASE WHEN json_type(doc, '$.felt') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(doc ->> '$.felt' AS INT) END AS felt,
    CASE WHEN json_type(doc, '$.cdi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> '$.cdi' AS DOUBLE) END AS cdi,
    CASE WHEN json_type(doc, '$.mmi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(doc ->> '$.mmi' AS DOUBLE) END AS mmi,
    doc ->> '$.alert' AS alert,
    doc ->> '$.status' AS status,
    CASE WHEN json_type(doc, '$.tsunami') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(doc ->> '$.tsunami' AS INT) END AS tsunami,
    CASE WHEN json_type(doc, '$.sig') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(doc ->> '$.sig' AS INT) END AS sig,
    doc ->> '$.ids' AS ids,
    doc ->> '$.sources' AS sources,
    doc ->> '$.types' AS types,
    doc ->> '$.event_type' AS event_type,
    sent_at AS kafka_timestamp,
    json_type(doc, '$.id') = 'VARCHAR' AS id_is_text
FROM documents
