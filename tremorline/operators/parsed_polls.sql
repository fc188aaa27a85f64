-- Every poll with its list of features and the cutoff in force.
WITH documents AS (
    SELECT * REPLACE (make_timestamp(epoch_us(polled_at)) AS polled_at), if(json_valid(body), body, 'null') AS doc
    FROM feed_snapshots
), lists AS (
    SELECT *,
           json_type(doc) = 'OBJECT' AS is_object,
           coalesce(json_type(doc, '$.features') = 'ARRAY', false) AS has_list,
           json_extract(doc, '$.features[*]') AS features,
           len(features) AS fetched
    FROM documents
)
SELECT *,
       max(if(fetched > 0, epoch_us(polled_at) // 1000, NULL)) OVER (
           PARTITION BY run_id ORDER BY polled_at, snapshot_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS cutoff_ms
FROM lists
