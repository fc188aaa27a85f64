WITH events AS {{located_events}}, near AS (
    SELECT a.id, b.id AS other_id, b.magnitude AS other_magnitude, (b.timestamp - a.timestamp) / 3600000 AS later_hours
    FROM events AS a
    JOIN events AS b ON a.magnitude >= 6 AND b.magnitude < a.magnitude
    WHERE abs(later_hours) <= 168 AND {{great_circle_km}} <= 50
)
SELECT id, magnitude, count(*) FILTER (later_hours < 0) AS foreshocks, count(*) FILTER (later_hours > 0) AS aftershocks,
       count(*) FILTER (later_hours > 0 AND later_hours <= 24) AS first_day,
       first(other_id ORDER BY other_magnitude DESC, later_hours, other_id) FILTER (later_hours > 0) AS largest_id,
       max(other_magnitude) FILTER (later_hours > 0) AS largest_magnitude
FROM events LEFT JOIN near USING (id)
WHERE magnitude >= 6
GROUP BY ALL
