-- Every feature as an event, with the rest of what is known about it in the struct called seen.
WITH listed AS (
    SELECT snapshot_id, polled_at, cutoff_ms,
           (generate_subscripts(features, 1) - 1)::INTEGER AS feature_index,
           coalesce(unnest(features), 'null') AS feature
    FROM {{parsed_polls}}
)
SELECT
    if(json_exists(feature, '$.id'), feature ->> '$.id', '') AS id,
    CASE WHEN json_type(feature, '$.properties.mag') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.mag') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(feature ->> '$.properties.mag' AS DOUBLE) END AS magnitude,
    if(json_exists(feature, '$.properties.place'), feature ->> '$.properties.place', '') AS place,
    CASE WHEN json_type(feature, '$.properties.time') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.time') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(feature ->> '$.properties.time' AS BIGINT) END AS timestamp,
    CASE WHEN json_type(feature, '$.geometry.coordinates[0]') IS NULL THEN 0
         WHEN json_type(feature, '$.geometry.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(feature ->> '$.geometry.coordinates[0]' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(feature, '$.geometry.coordinates[1]') IS NULL THEN 0
         WHEN json_type(feature, '$.geometry.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(feature ->> '$.geometry.coordinates[1]' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(feature, '$.geometry.coordinates[2]') IS NULL THEN 0
         WHEN json_type(feature, '$.geometry.coordinates[2]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(feature ->> '$.geometry.coordinates[2]' AS DOUBLE) END AS depth,
    if(json_exists(feature, '$.properties.magType'), feature ->> '$.properties.magType', '') AS mag_type,
    CASE WHEN json_type(feature, '$.properties.nst') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.nst') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(feature ->> '$.properties.nst' AS INT) END AS nst,
    CASE WHEN json_type(feature, '$.properties.gap') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.gap') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(feature ->> '$.properties.gap' AS DOUBLE) END AS gap,
    CASE WHEN json_type(feature, '$.properties.dmin') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.dmin') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(feature ->> '$.properties.dmin' AS DOUBLE) END AS dmin,
    CASE WHEN json_type(feature, '$.properties.rms') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.rms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(feature ->> '$.properties.rms' AS DOUBLE) END AS rms,
    if(json_exists(feature, '$.properties.net'), feature ->> '$.properties.net', '') AS net,
    if(json_exists(feature, '$.properties.updated'), coalesce(feature ->> '$.properties.updated', 'None'), '')
        AS updated,
    if(json_exists(feature, '$.properties.tz'), coalesce(feature ->> '$.properties.tz', 'None'), '') AS tz,
    if(json_exists(feature, '$.properties.url'), feature ->> '$.properties.url', '') AS url,
    if(json_exists(feature, '$.properties.detail'), feature ->> '$.properties.detail', '') AS detail,
    CASE WHEN json_type(feature, '$.properties.felt') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.felt') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(feature ->> '$.properties.felt' AS INT) END AS felt,
    CASE WHEN json_type(feature, '$.properties.cdi') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.cdi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(feature ->> '$.properties.cdi' AS DOUBLE) END AS cdi,
    CASE WHEN json_type(feature, '$.properties.mmi') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.mmi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(feature ->> '$.properties.mmi' AS DOUBLE) END AS mmi,
    if(json_exists(feature, '$.properties.alert'), feature ->> '$.properties.alert', '') AS alert,
    if(json_exists(feature, '$.properties.status'), feature ->> '$.properties.status', '') AS status,
    CASE WHEN json_type(feature, '$.properties.tsunami') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.tsunami') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(feature ->> '$.properties.tsunami' AS INT) END AS tsunami,
    CASE WHEN json_type(feature, '$.properties.sig') IS NULL THEN 0
         WHEN json_type(feature, '$.properties.sig') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(feature ->> '$.properties.sig' AS INT) END AS sig,
    if(json_exists(feature, '$.properties.ids'), feature ->> '$.properties.ids', '') AS ids,
    if(json_exists(feature, '$.properties.sources'), feature ->> '$.properties.sources', '') AS sources,
    if(json_exists(feature, '$.properties.types'), feature ->> '$.properties.types', '') AS types,
    if(json_exists(feature, '$.properties.type'), feature ->> '$.properties.type', '') AS event_type,
    struct_pack(
        snapshot_id, polled_at, feature_index, cutoff_ms, feature,
        text_id := if(json_type(feature, '$.id') = 'VARCHAR', feature ->> '$.id', NULL),
        is_fresh := cutoff_ms IS NULL OR coalesce(timestamp >= cutoff_ms, false),
        reason := CASE WHEN json_type(feature) <> 'OBJECT' THEN 'feature'
                       WHEN json_type(feature, '$.geometry') <> 'OBJECT' THEN 'geometry'
                       WHEN json_type(feature, '$.properties') <> 'OBJECT' THEN 'properties'
                       WHEN json_type(feature, '$.geometry.coordinates') <> 'ARRAY' THEN 'coordinates'
                       WHEN json_type(feature, '$.id') NOT IN ('VARCHAR', 'NULL') THEN 'id' END
    ) AS seen
FROM listed
