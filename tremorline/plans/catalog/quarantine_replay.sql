WITH merged AS (
    SELECT * EXCLUDE (inserted) FROM {{insert_if_absent}}
), refused AS (
    SELECT DISTINCT ON (arrival_id) * FROM {{arrival_rows}} WHERE {{is_refused}}
), judged AS (
    SELECT *,
           CASE WHEN id IS NULL OR length(id) > 255 THEN 'unrepairable'
                WHEN id IN (SELECT id FROM merged) THEN 'superseded'
                WHEN arrival_id = min(arrival_id) OVER (PARTITION BY id) THEN 'recovered'
                ELSE 'superseded' END AS outcome
    FROM refused
), stored AS (
    SELECT * FROM merged
    UNION ALL
    SELECT * EXCLUDE (arrival_id, kafka_timestamp, outcome) REPLACE (
               left(mag_type, 10) AS mag_type, left(net, 10) AS net, left(updated, 50) AS updated, left(tz, 10) AS tz,
               left(alert, 20) AS alert, left(status, 20) AS status, left(event_type, 50) AS event_type
           ),
           TIMESTAMP '2024-01-31'
    FROM judged
    WHERE outcome = 'recovered'
)
SELECT * FROM (SELECT arrival_id, outcome, id FROM judged) LEFT JOIN stored USING (id)
