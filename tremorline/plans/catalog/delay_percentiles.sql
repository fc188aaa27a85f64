-- The percentiles of column delay in a table called delays, per value of all its other columns.
WITH sorted AS (
    SELECT * EXCLUDE (delay), count(*) AS events, count(*) FILTER (delay < 0) AS early, list_sort(list(delay)) AS ms
    FROM delays
    GROUP BY ALL
)
SELECT * EXCLUDE (ms), ms[ceil(50 * events / 100)::BIGINT] AS p50_ms, ms[ceil(95 * events / 100)::BIGINT] AS p95_ms,
       ms[ceil(99 * events / 100)::BIGINT] AS p99_ms, ms[events] AS max_ms
FROM sorted
