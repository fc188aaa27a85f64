WITH zones AS (
    SELECT *,
           coalesce(len(ring) >= 3 AND len(ring) = len(list_filter(ring, lambda corner:
               corner.longitude BETWEEN -180 AND 180 AND corner.latitude BETWEEN -90 AND 90)), false) AS usable
    FROM map_zones
), edges AS (
    SELECT zone_id, p.longitude AS x1, p.latitude AS y1, q.longitude AS x2, q.latitude AS y2
    FROM (SELECT zone_id, unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q FROM zones WHERE usable)
), inside AS (
    SELECT zone_id, id, finite_magnitude, finite_depth
    FROM edges
    JOIN {{stored_events}} ON located AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY ALL
    HAVING count(*) FILTER ((y1 > latitude) <> (y2 > latitude)
                            AND longitude < x1 + (latitude - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
        OR bool_or(longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND (x2 - x1) * (latitude - y1) = (y2 - y1) * (longitude - x1))
)
SELECT zone_id, name, usable, count(id) AS events, max(finite_magnitude) AS max_magnitude,
       avg(finite_depth) AS mean_depth
FROM zones LEFT JOIN inside USING (zone_id)
GROUP BY ALL
