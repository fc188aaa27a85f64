WITH events AS (
    SELECT network AS net, event_time, count(*) OVER whole - 1 AS waits,
           nullif(max(timestamp) OVER whole - min(timestamp) OVER whole, 0) AS span_ms
    FROM {{stored_events}}
    WHERE event_time >= TIMESTAMP '2024-01-01' AND event_time < TIMESTAMP '2024-01-31'
    WINDOW whole AS (PARTITION BY network)
), gaps AS (
    SELECT net, waits, span_ms,
           lag(event_time, 1, TIMESTAMP '2024-01-01') OVER (PARTITION BY net ORDER BY event_time) AS silent_from,
           event_time AS silent_until
    FROM events
    UNION ALL
    SELECT net, waits, span_ms, max(event_time), NULL FROM events GROUP BY net, waits, span_ms
)
SELECT net, silent_from, silent_until,
       (epoch_ms(coalesce(silent_until, TIMESTAMP '2024-01-31')) - epoch_ms(silent_from)) / span_ms * waits
           AS expected_events
FROM gaps
WHERE waits * exp(-expected_events) < 0.01
