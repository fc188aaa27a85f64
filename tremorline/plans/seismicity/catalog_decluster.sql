WITH events AS (
    SELECT *, pow(10, 0.1238 * magnitude + 0.983) AS window_km,
           pow(10, if(magnitude >= 6.5, 0.032 * magnitude + 2.7389, 0.5409 * magnitude - 0.547)) * 86400000 AS window_ms
    FROM {{located_events}}
), mains AS (
    SELECT b.id, first(a.id ORDER BY a.magnitude DESC, a.timestamp, a.id) AS main_id
    FROM events AS a
    JOIN events AS b ON b.latitude BETWEEN a.latitude - a.window_km / 111 AND a.latitude + a.window_km / 111
    WHERE a.magnitude - b.magnitude > 0 AND b.timestamp - a.timestamp BETWEEN 1 AND a.window_ms
      AND {{great_circle_km}} <= a.window_km
    GROUP BY b.id
)
SELECT id, magnitude, main_id IS NOT NULL AS dependent, main_id FROM events LEFT JOIN mains USING (id)
