WITH RECURSIVE named AS (
    SELECT id, id AS name FROM {{stored_rows}}
    UNION
    SELECT id, trim(unnest(string_split(ids, ',')), ' ') FROM {{stored_rows}}
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM named AS a JOIN named AS b USING (name) WHERE name <> ''
), reached(id, origin) AS (
    SELECT id, id FROM {{stored_rows}}
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
), labelled AS (
    SELECT id, min(origin) AS group_id FROM reached GROUP BY id
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (
           PARTITION BY group_id ORDER BY status IS DISTINCT FROM 'reviewed', nst DESC NULLS LAST, id
       ) = 1 AS preferred
FROM {{stored_rows}} JOIN labelled USING (id)
