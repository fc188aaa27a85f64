-- The items of all six panels, from tables called lookbacks and shown.
WITH summary AS (
    SELECT hours, [count(id), avg(finite_magnitude), max(finite_magnitude)] AS figures
    FROM lookbacks LEFT JOIN shown USING (hours)
    GROUP BY hours
), measures AS (
    SELECT *, max(x) OVER chart - min(x) OVER chart AS span
    FROM (SELECT hours, unnest(['magnitude', 'depth']) AS panel, unnest([finite_magnitude, finite_depth]) AS x
          FROM shown)
    WHERE x IS NOT NULL
    WINDOW chart AS (PARTITION BY hours, panel)
)
SELECT hours, 'summary' AS panel, unnest(['total', 'mean', 'max']) AS item, unnest(figures) AS value FROM summary
UNION ALL
SELECT hours, 'map', id, finite_magnitude FROM shown WHERE located
UNION ALL
SELECT hours, panel, floor(x / {{bin_width}} + 1e-9)::BIGINT::VARCHAR, count(*) FROM measures GROUP BY ALL
UNION ALL
SELECT hours, 'hourly', strftime(event_time, '%Y-%m-%d %H'), count(*)
FROM shown
WHERE event_time IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT hours, 'latest', id, row_no FROM shown WHERE row_no <= 10
