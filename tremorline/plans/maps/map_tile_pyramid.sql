WITH points AS (
    SELECT *, radians(least(greatest(latitude, -85.0511), 85.0511)) AS angle, unnest(range(11))::INTEGER AS zoom
    FROM {{stored_events}}
    WHERE located
)
SELECT zoom,
       least(floor((longitude + 180) / 360 * 2 ^ zoom), 2 ^ zoom - 1)::INTEGER AS tile_x,
       least(greatest(floor((1 - ln(tan(angle) + 1 / cos(angle)) / pi()) / 2 * 2 ^ zoom), 0), 2 ^ zoom - 1)::INTEGER
           AS tile_y,
       count(*) AS events, max(finite_magnitude) AS max_magnitude,
       first(id ORDER BY finite_magnitude DESC, id) FILTER (finite_magnitude IS NOT NULL) AS strongest_id
FROM points
GROUP BY ALL
