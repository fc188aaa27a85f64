WITH reports AS (
    SELECT id, arrival_id, status, coalesce(net, '') AS net, epoch_us(kafka_timestamp) // 1000 AS sent_ms
    FROM {{arrival_rows}}
    WHERE id <> '' AND magnitude BETWEEN -2 AND 10
), turnarounds AS (
    SELECT net,
           (SELECT arg_min(b.sent_ms, b.arrival_id) FROM reports AS b
            WHERE b.id = a.id AND b.status = 'reviewed' AND b.arrival_id > a.arrival_id) - sent_ms AS delay
    FROM (SELECT DISTINCT ON (id) * FROM reports WHERE status = 'automatic' ORDER BY arrival_id) AS a
), delays AS (
    SELECT * FROM turnarounds WHERE delay IS NOT NULL
)
SELECT * REPLACE (coalesce(events, 0) AS events, coalesce(early, 0) AS early)
FROM (SELECT net, count(*) - count(delay) AS waiting FROM turnarounds GROUP BY net)
LEFT JOIN {{delay_percentiles}} USING (net)
