SELECT snapshot_id, run_id, polls.cutoff_ms, fetched,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'dropped') AS dropped,
       count(*) FILTER (outcome = 'published') AS published
FROM {{parsed_polls}} AS polls
LEFT JOIN {{poll_cutoff}} USING (snapshot_id)
GROUP BY ALL
