WITH revisions AS (
    SELECT *, {{revision_number}} AS revision, (magnitude, longitude, latitude, depth, status) AS state
    FROM {{arrival_rows}}
    WHERE id <> '' AND revision IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, revision ORDER BY arrival_id) = 1
), starts AS (
    SELECT * FROM revisions QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY revision)
)
SELECT id, (row_number() OVER event)::INTEGER AS version, magnitude, longitude, latitude, depth, status,
       revision AS valid_from_ms, lead(revision) OVER event AS valid_to_ms
FROM starts
WINDOW event AS (PARTITION BY id ORDER BY revision)
