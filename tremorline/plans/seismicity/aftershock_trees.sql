WITH RECURSIVE events AS (
    SELECT * FROM {{located_events}} WHERE magnitude >= 2
), candidates AS (
    SELECT b.id, a.id AS candidate_id, {{great_circle_km}} AS km,
           (b.timestamp - a.timestamp) / 31557600000 * pow(greatest(km, 0.1), 1.6) * pow(10, -a.magnitude) AS proximity
    FROM events AS a
    JOIN events AS b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE b.timestamp - a.timestamp BETWEEN 1 AND 168 * 3600000
), parents AS (
    SELECT id, first(candidate_id ORDER BY proximity, candidate_id) AS parent_id
    FROM candidates
    WHERE km <= 100 AND proximity < 1e-5
    GROUP BY id
), trees(id, parent_id, root_id, generation) AS (
    SELECT id, NULL::VARCHAR, id, 0 FROM events WHERE id NOT IN (SELECT id FROM parents)
    UNION ALL
    SELECT parents.id, parents.parent_id, root_id, generation + 1
    FROM parents JOIN trees ON parents.parent_id = trees.id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM trees
