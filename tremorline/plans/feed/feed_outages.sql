WITH ordered AS (
    SELECT *, sum(has_list::INTEGER) OVER run AS good_polls, lead(polled_at) OVER run AS next_at,
           row_number() OVER run AS place
    FROM {{parsed_polls}}
    WINDOW run AS (PARTITION BY run_id ORDER BY polled_at, snapshot_id)
)
SELECT arg_min(snapshot_id, place) AS first_snapshot_id, run_id, min(polled_at) AS started_at,
       max(polled_at) AS last_failed_at, count(*) AS failed_polls, arg_max_null(next_at, place) AS recovered_at
FROM ordered
WHERE NOT has_list
GROUP BY run_id, good_polls
