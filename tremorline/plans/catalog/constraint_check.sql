WITH measured AS (
    SELECT DISTINCT arrival_id, id,
           unnest(['id', 'updated', 'event_type', 'alert', 'status', 'mag_type', 'net', 'tz']) AS field,
           length(unnest([id, updated, event_type, alert, status, mag_type, net, tz]))::INTEGER AS chars,
           unnest([255, 50, 50, 20, 20, 10, 10, 10]) AS most
    FROM {{arrival_rows}}
)
SELECT arrival_id, field, if(chars IS NULL, 'null', 'too_long') AS rule, id, chars
FROM measured
WHERE chars > most OR (field = 'id' AND id IS NULL)
