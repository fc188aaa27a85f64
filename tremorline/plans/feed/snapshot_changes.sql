WITH polls AS (
    SELECT snapshot_id, lag(snapshot_id) OVER (PARTITION BY run_id ORDER BY polled_at, snapshot_id) AS previous_id
    FROM {{parsed_polls}}
    WHERE has_list
), listed AS (
    SELECT seen.snapshot_id AS listed_in, seen.text_id AS id,
           if(json_type(seen.feature, '$.properties.updated') LIKE '%BIGINT', try_cast(updated AS BIGINT), NULL)
               AS revision
    FROM {{flat_features}}
    WHERE seen.text_id <> ''
    QUALIFY row_number() OVER (PARTITION BY seen.snapshot_id, seen.text_id ORDER BY seen.feature_index) = 1
), earlier AS (
    SELECT * FROM polls JOIN listed ON listed_in = previous_id
), later AS (
    SELECT * FROM polls JOIN listed ON listed_in = snapshot_id
)
SELECT snapshot_id, id,
       CASE WHEN earlier.listed_in IS NULL THEN 'added' WHEN later.listed_in IS NULL THEN 'removed'
            WHEN earlier.revision IS DISTINCT FROM later.revision THEN 'revised' END AS change,
       earlier.revision AS old_updated, later.revision AS new_updated
FROM earlier FULL JOIN later USING (snapshot_id, id)
WHERE change IS NOT NULL
